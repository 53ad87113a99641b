WITH months AS (
  SELECT tipo_delito, mes, sum(incidencia) AS n,
         (sum(sum(incidencia)) OVER (PARTITION BY tipo_delito))::BIGINT AS total
  FROM monthly_counts WHERE tipo_delito IS NOT NULL AND mes BETWEEN 1 AND 12 GROUP BY 1, 2
), types AS (
  SELECT tipo_delito, total, map(list(mes), list(100 * n / nullif(total, 0))) AS m
  FROM months GROUP BY 1, 2
)
SELECT tipo_delito, total, m[1] AS ene, m[2] AS feb, m[3] AS mar, m[4] AS abr, m[5] AS may,
       m[6] AS jun, m[7] AS jul, m[8] AS ago, m[9] AS sep, m[10] AS oct, m[11] AS nov, m[12] AS dic
FROM types ORDER BY total DESC, tipo_delito LIMIT 10
