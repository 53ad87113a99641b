WITH files AS (
  SELECT *, dense_rank() OVER (ORDER BY ingestion_date DESC) AS age FROM raw_files QUALIFY age <= 2
), names AS (
  SELECT raw_filename, list(content ORDER BY content) FILTER (age = 2) AS was,
         list(content ORDER BY content) FILTER (age = 1) AS now
  FROM files GROUP BY raw_filename
)
SELECT raw_filename,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
            WHEN was = now THEN 'kept' ELSE 'changed' END AS change,
       list_sum([octet_length(bytes) FOR bytes IN was])::BIGINT AS old_bytes,
       list_sum([octet_length(bytes) FOR bytes IN now])::BIGINT AS new_bytes
FROM names
