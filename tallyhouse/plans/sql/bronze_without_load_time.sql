SELECT * EXCLUDE (file_id) FROM $raw_wide_rows JOIN $raw_lineage USING (file_id)
WHERE _ingestion_date = (SELECT max(ingestion_date) FROM raw_files)
