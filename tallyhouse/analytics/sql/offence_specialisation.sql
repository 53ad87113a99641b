SELECT *, 100 * total / sum(total) OVER (PARTITION BY cvegeo) AS local_pct,
       100 * sum(total) OVER (PARTITION BY tipo_delito) / sum(total) OVER () AS national_pct,
       local_pct / national_pct AS quotient
FROM (
  SELECT cvegeo, tipo_delito, sum(incidencia)::BIGINT AS total
  FROM monthly_counts WHERE incidencia > 0 AND cvegeo || tipo_delito IS NOT NULL GROUP BY ALL
)
