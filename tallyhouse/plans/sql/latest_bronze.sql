SELECT * FROM bronze_counts
WHERE _ingestion_date = (SELECT max(_ingestion_date) FROM bronze_counts)
