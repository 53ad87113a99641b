SELECT 'downloads' AS table_name, count(*) AS row_count FROM downloads
UNION ALL SELECT 'raw_files', count(*) FROM raw_files
UNION ALL SELECT 'raw_manifests', count(*) FROM raw_manifests
UNION ALL SELECT 'bronze_counts', count(*) FROM bronze_counts
UNION ALL SELECT 'silver_counts', count(*) FROM silver_counts
UNION ALL SELECT 'quarantine_counts', count(*) FROM quarantine_counts
UNION ALL SELECT 'monthly_counts', count(*) FROM monthly_counts
