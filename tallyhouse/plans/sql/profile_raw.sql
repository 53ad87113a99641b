WITH data AS (SELECT * FROM $raw_fields WHERE record > 1),
first_places AS (
  SELECT file_id, header, min(place) AS place FROM $raw_headers JOIN raw_files USING (file_id)
  WHERE header IS NOT NULL AND ingestion_date = (SELECT max(ingestion_date) FROM raw_files)
  GROUP BY ALL
)
SELECT header AS column_name, min(place)::INT AS position, count(DISTINCT file_id) AS file_count,
       count(record) AS record_count, count(record) - count(field) AS null_count,
       count(field) - count(number) AS non_integer_count,
       IF(count(field) > 0 AND count(field) = count(number), 'BIGINT', 'STRING') AS inferred_type
FROM first_places
LEFT JOIN (SELECT DISTINCT file_id, record FROM data) USING (file_id)
LEFT JOIN data USING (file_id, record, place)
GROUP BY header
