WITH entries AS (
  SELECT 'raw' AS layer, ingestion_date, raw_filename AS file FROM raw_files
  UNION ALL SELECT 'bronze', _ingestion_date, _source_file FROM bronze_counts
  UNION ALL SELECT 'silver', _ingestion_date, _source_file FROM silver_counts
  UNION ALL SELECT 'quarantine', _ingestion_date, _source_file FROM quarantine_counts
), snapshots AS (
  SELECT unnest(['raw', 'bronze', 'silver', 'quarantine']) AS layer, ingestion_date
  FROM (SELECT DISTINCT ingestion_date FROM entries)
)
SELECT layer, ingestion_date, count(file) AS row_count, count(DISTINCT file) AS file_count,
       (layer, ingestion_date) IN (SELECT (layer, max(ingestion_date)) FROM entries GROUP BY layer)
         AS is_latest
FROM snapshots LEFT JOIN entries USING (layer, ingestion_date)
GROUP BY layer, ingestion_date
