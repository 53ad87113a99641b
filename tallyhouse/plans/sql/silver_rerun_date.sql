WITH rerun AS (SELECT max(_ingestion_date) FROM silver_counts),
stored AS (
  SELECT 'silver' AS layer, _ingestion_date, cantidad FROM silver_counts
  UNION ALL SELECT 'quarantine', _ingestion_date, cantidad FROM quarantine_counts
), entries AS (
  SELECT *, true AS was, _ingestion_date != (FROM rerun) AS stays FROM stored
  UNION ALL
  SELECT IF(cantidad >= 0, 'silver', 'quarantine'), _ingestion_date, cantidad, false, true
  FROM $bronze_cells WHERE _ingestion_date = (FROM rerun)
), snapshots AS (
  SELECT DISTINCT unnest(['silver', 'quarantine']) AS layer, _ingestion_date FROM stored
)
SELECT layer, _ingestion_date AS ingestion_date,
       count(*) FILTER (was) AS rows_before, count(*) FILTER (stays) AS rows_after,
       coalesce(sum(cantidad) FILTER (was), 0)::BIGINT AS total_before,
       coalesce(sum(cantidad) FILTER (stays), 0)::BIGINT AS total_after
FROM snapshots LEFT JOIN entries USING (layer, _ingestion_date)
GROUP BY ALL
