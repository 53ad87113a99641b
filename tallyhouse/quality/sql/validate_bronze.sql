SELECT max(_ingestion_date) AS ingestion_date, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE bronze_counts))::INT AS column_count, '' AS missing_columns,
       IF(count(*) > 0, 'PASS', 'FAIL') AS status
FROM $latest_bronze
