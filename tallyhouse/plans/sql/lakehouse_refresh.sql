-- Each layer's statement runs on the one before, which stands in for the table of that name.
WITH bronze_counts AS (SELECT *, '' AS _load_datetime_utc FROM $bronze_without_load_time),
silver_counts AS $bronze_to_silver,
tables AS (
  SELECT 'bronze' AS table_name, count(*) // 12 AS row_count, coalesce(sum(cantidad), 0) AS total
  FROM $bronze_cells
  UNION ALL SELECT 'silver', count(*), coalesce(sum(cantidad), 0) FROM silver_counts
  UNION ALL SELECT 'quarantine', count(*), coalesce(sum(cantidad), 0) FROM $bronze_to_quarantine
  UNION ALL
  SELECT *, IF(table_name LIKE 'sat%', (SELECT coalesce(sum(cantidad), 0) FROM silver_counts), NULL)
  FROM $vault_table_rows
)
SELECT table_name, (SELECT max(ingestion_date) FROM raw_files) AS ingestion_date, row_count,
       total::BIGINT AS total
FROM tables
