SELECT * FROM silver_counts
WHERE _ingestion_date = (SELECT max(_ingestion_date) FROM silver_counts)
