SELECT * FROM silver_counts
WHERE _ingestion_date = (
  SELECT DISTINCT _ingestion_date FROM silver_counts ORDER BY 1 DESC LIMIT 1 OFFSET 1
)
