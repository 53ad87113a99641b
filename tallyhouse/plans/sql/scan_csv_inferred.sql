WITH cells AS (
  SELECT file_id, record, place, coalesce(header, '') AS header, field, number
  FROM $raw_cells JOIN raw_files USING (file_id)
  WHERE ingestion_date = (SELECT max(ingestion_date) FROM raw_files)
), types AS (
  SELECT file_id, place,
         CASE WHEN count(field) = 0 THEN 'STRING'
              WHEN count(field) = count(number) THEN 'BIGINT'
              WHEN bool_and(regexp_full_match(field, ' *[+-]?[0-9]+(\.[0-9]+)? *')) THEN 'DOUBLE'
              ELSE 'STRING' END AS inferred_type
  FROM cells GROUP BY ALL
)
SELECT file_id, record - 1 AS record_no, place::INT AS position, header, inferred_type,
       IF(inferred_type = 'BIGINT', number, NULL) AS bigint_value,
       IF(inferred_type = 'DOUBLE', try_cast(field AS DOUBLE), NULL) AS double_value,
       IF(inferred_type = 'STRING', field, NULL) AS string_value
FROM cells JOIN types USING (file_id, place)
