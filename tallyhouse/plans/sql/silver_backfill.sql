SELECT _ingestion_date AS ingestion_date, clave_entidad,
       count(*) FILTER (cantidad >= 0) AS silver_rows,
       count(*) FILTER (cantidad IS NULL OR cantidad < 0) AS quarantined_rows,
       sum(greatest(cantidad, 0))::BIGINT AS silver_total,
       sum(least(cantidad, 0))::BIGINT AS quarantined_total
FROM $bronze_cells
WHERE _ingestion_date NOT IN (SELECT _ingestion_date FROM silver_counts)
GROUP BY ALL
