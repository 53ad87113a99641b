SELECT table_name, (SELECT max(_ingestion_date) FROM silver_counts) AS ingestion_date, row_count
FROM $vault_table_rows
