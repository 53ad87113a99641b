SELECT *, last_seen != (SELECT max(_ingestion_date) FROM silver_counts) AS withdrawn
FROM (
  SELECT anio, mes, clave_municipio, bien_juridico, tipo_delito, subtipo_delito, modalidad,
         arg_max(reported, _ingestion_date) AS cantidad,
         min(_ingestion_date) AS first_seen, max(_ingestion_date) AS last_seen
  FROM $cell_values WHERE reported IS NOT NULL GROUP BY ALL
)
