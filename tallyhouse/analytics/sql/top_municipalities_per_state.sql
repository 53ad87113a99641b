WITH totals AS (
  SELECT clave_entidad, tipo_delito, cvegeo, sum(incidencia)::BIGINT AS total
  FROM monthly_counts WHERE clave_entidad || tipo_delito || cvegeo IS NOT NULL
  GROUP BY ALL HAVING total > 0
)
SELECT clave_entidad, tipo_delito,
       row_number() OVER (state ORDER BY total DESC, cvegeo)::INT AS position, cvegeo, total,
       100 * total / sum(total) OVER state AS state_pct
FROM totals
WINDOW state AS (PARTITION BY clave_entidad, tipo_delito)
QUALIFY position <= 3
