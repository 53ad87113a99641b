SELECT _ingestion_date, count(*) FILTER (cantidad < 0) AS negative_sentinel_rows
FROM $bronze_cells GROUP BY ALL
