SELECT count(*) AS quarantined_rows, coalesce(sum(cantidad), 0)::BIGINT AS quarantined_total
FROM quarantine_counts
WHERE _ingestion_date = (SELECT max(_ingestion_date) FROM silver_counts)
