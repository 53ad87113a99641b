WITH entries AS (
  SELECT *, true AS expected FROM $bronze_cells
  UNION ALL BY NAME SELECT *, false AS expected FROM silver_counts
  UNION ALL BY NAME SELECT *, false AS expected FROM quarantine_counts
), cells AS (
  SELECT _ingestion_date AS ingestion_date, anio, mes, clave_municipio,
         bien_juridico, tipo_delito, subtipo_delito, modalidad,
         count(*) FILTER (expected) AS expected_rows, count(*) FILTER (NOT expected) AS stored_rows,
         coalesce(sum(cantidad) FILTER (expected), 0)::BIGINT AS expected_total,
         coalesce(sum(cantidad) FILTER (NOT expected), 0)::BIGINT AS stored_total
  FROM entries
  WHERE _ingestion_date IN (SELECT _ingestion_date FROM silver_counts)
  GROUP BY ALL
)
SELECT *, ['lost', 'altered', 'surplus'][2 + sign(stored_rows - expected_rows)] AS problem
FROM cells
WHERE stored_rows != expected_rows OR stored_total != expected_total
