WITH cells AS (
  SELECT * FROM $raw_cells WHERE file_id IN (SELECT file_id FROM $raw_sound_files)
), records AS (
  SELECT file_id, record,
         max(number) FILTER (name = 'ano') AS ano,
         max(number) FILTER (name = 'cve_municipio') AS cve_municipio,
         max(field) FILTER (name = 'bien_juridico_afectado') AS bien_juridico_afectado,
         max(field) FILTER (name = 'tipo_de_delito') AS tipo_de_delito,
         max(field) FILTER (name = 'subtipo_de_delito') AS subtipo_de_delito,
         max(field) FILTER (name = 'modalidad') AS modalidad
  FROM cells GROUP BY ALL
)
SELECT file_id, record - 1 AS record_no, place::INT AS position, coalesce(header, '') AS header,
       name AS column_name, field AS value, records.* EXCLUDE (file_id, record),
       _source_file, _ingestion_date
FROM cells JOIN records USING (file_id, record) JOIN $raw_lineage USING (file_id)
WHERE name NOT IN (SELECT name FROM $wide_names)
  AND _ingestion_date = (SELECT max(ingestion_date) FROM raw_files)
