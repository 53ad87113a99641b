WITH loads AS (
  SELECT file_id, count(*) AS n, sum(12 - list_count(cells)) AS nulls,
         sum(list_sum(cells)) AS summed
  FROM (
    SELECT file_id, [enero, febrero, marzo, abril, mayo, junio, julio, agosto, septiembre, octubre,
                     noviembre, diciembre] AS cells
    FROM $raw_wide_rows JOIN $raw_lineage USING (file_id)
  )
  GROUP BY file_id
)
SELECT file_id, ingestion_date,
       CASE WHEN file_id NOT IN (SELECT file_id FROM $raw_lineage) THEN 'bad_manifest'
            WHEN file_id NOT IN $raw_sound_files THEN 'bad_header' ELSE 'loaded' END AS status,
       coalesce(n, 0) AS bronze_rows, coalesce(nulls, 0)::BIGINT AS null_cells,
       coalesce(summed, 0)::BIGINT AS total
FROM raw_files LEFT JOIN loads USING (file_id)
