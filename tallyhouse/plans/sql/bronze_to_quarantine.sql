SELECT * FROM $write_quarantine
WHERE _ingestion_date = (SELECT max(_ingestion_date) FROM bronze_counts)
