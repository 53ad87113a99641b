WITH states AS (
  SELECT entidad, map(list(mes), list(total)) AS m,
         coalesce(sum(total) FILTER (mes BETWEEN 1 AND 12), 0) AS yearly
  FROM (SELECT entidad, mes, sum(incidencia)::BIGINT AS total FROM monthly_counts GROUP BY ALL)
  WHERE entidad IS NOT NULL GROUP BY entidad
)
SELECT row_number() OVER (ORDER BY yearly, entidad)::INT AS position, entidad,
       m[1] AS ene, m[2] AS feb, m[3] AS mar, m[4] AS abr, m[5] AS may, m[6] AS jun,
       m[7] AS jul, m[8] AS ago, m[9] AS sep, m[10] AS oct, m[11] AS nov, m[12] AS dic
FROM states
