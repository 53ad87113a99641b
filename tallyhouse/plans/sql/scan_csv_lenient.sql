SELECT wide.* EXCLUDE (file_id) FROM $raw_wide_rows wide JOIN raw_files USING (file_id)
WHERE ingestion_date = (SELECT max(ingestion_date) FROM raw_files)
