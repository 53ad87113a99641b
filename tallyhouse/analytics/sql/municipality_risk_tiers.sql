SELECT tipo_delito, cvegeo, total, 100 * b / n AS percentile, (1 + 5 * b // n)::INT AS tier
FROM (
  SELECT tipo_delito, cvegeo, sum(incidencia)::BIGINT AS total,
         rank() OVER (PARTITION BY tipo_delito ORDER BY sum(incidencia)) - 1 AS b,
         count(*) OVER (PARTITION BY tipo_delito) AS n
  FROM monthly_counts WHERE tipo_delito || cvegeo IS NOT NULL GROUP BY 1, 2
)
