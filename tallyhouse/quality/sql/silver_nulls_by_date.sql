UNPIVOT (
  SELECT _ingestion_date AS ingestion_date, count(*) - count(COLUMNS(*)) AS "\0"
  FROM silver_counts GROUP BY 1
) ON COLUMNS(* EXCLUDE (ingestion_date)) INTO NAME column_name VALUE null_count
