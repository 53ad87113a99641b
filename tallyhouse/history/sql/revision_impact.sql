WITH totals AS (
  SELECT _ingestion_date AS ingestion_date, clave_municipio, anio::BIGINT AS anio,
         sum(cantidad)::BIGINT AS reported
  FROM $bronze_cells
  WHERE clave_municipio IS NOT NULL AND anio IS NOT NULL AND cantidad >= 0
  GROUP BY ALL
), compared AS (
  SELECT ingestion_date, clave_municipio, anio, lag(ingestion_date) OVER releases AS previous_date,
         lag(coalesce(reported, 0)) OVER releases AS previous_total, coalesce(reported, 0) AS total
  FROM (SELECT DISTINCT _ingestion_date AS ingestion_date FROM bronze_counts)
  JOIN (SELECT DISTINCT clave_municipio, anio FROM totals) ON true
  LEFT JOIN totals USING (ingestion_date, clave_municipio, anio)
  WINDOW releases AS (PARTITION BY clave_municipio, anio ORDER BY ingestion_date)
)
SELECT *, total - previous_total AS delta, 100 * delta / nullif(previous_total, 0) AS delta_pct
FROM compared
WHERE total != previous_total
