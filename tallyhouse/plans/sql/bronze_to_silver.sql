SELECT anio, mes, strftime(first_day, '%Y-%m') AS anio_mes, first_day AS fecha_periodo,
       clave_entidad, clave_entidad_str, entidad, clave_municipio, clave_municipio_str, municipio,
       bien_juridico, tipo_delito, subtipo_delito, modalidad, cantidad,
       _record_source, _load_datetime_utc, _source_file, _source_file_sha256, _ingestion_date
FROM (
  SELECT *, IF(anio BETWEEN 1000 AND 9999, make_date(anio, mes, 1), NULL) AS first_day
  FROM $bronze_cells
)
WHERE cantidad >= 0 AND _ingestion_date = (SELECT max(_ingestion_date) FROM bronze_counts)
