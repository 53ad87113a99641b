-- Every month cell of every bronze row, cleaned and under silver's names.
WITH cleaned AS (
  SELECT * EXCLUDE (entidad, municipio, bien_juridico_afectado, tipo_de_delito, subtipo_de_delito,
                    modalidad),
         [trim(regexp_replace(text, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'))
          FOR text IN [entidad, municipio, bien_juridico_afectado, tipo_de_delito,
                       subtipo_de_delito, modalidad]] AS texts
  FROM bronze_counts
)
SELECT ano::INT AS anio, clave_ent AS clave_entidad, texts[1] AS entidad,
       cve_municipio AS clave_municipio, texts[2] AS municipio, texts[3] AS bien_juridico,
       texts[4] AS tipo_delito, texts[5] AS subtipo_delito, texts[6] AS modalidad,
       _record_source, _load_datetime_utc, _source_file, _source_file_sha256, _ingestion_date,
       mes_nombre,
       [enero, febrero, marzo, abril, mayo, junio, julio, agosto, septiembre, octubre, noviembre,
        diciembre][mes] AS cantidad,
       mes, printf('%02d', clave_ent) AS clave_entidad_str,
       printf('%05d', cve_municipio) AS clave_municipio_str
FROM cleaned, $month_names
