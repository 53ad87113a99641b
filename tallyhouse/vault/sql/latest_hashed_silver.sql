SELECT * FROM $hashed_silver
WHERE _ingestion_date = (SELECT max(_ingestion_date) FROM silver_counts)
