SELECT * EXCLUDE (ingestion_date) FROM $checks_by_date
WHERE ingestion_date = (SELECT max(_ingestion_date) FROM silver_counts)
