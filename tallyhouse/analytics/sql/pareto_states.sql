SELECT (row_number() OVER ranking)::INT AS position, *,
       100 * sum(total) OVER ranking / nullif(sum(total) OVER (), 0) AS pct_acum
FROM (SELECT entidad, sum(incidencia)::BIGINT AS total FROM monthly_counts GROUP BY 1)
WHERE entidad IS NOT NULL
WINDOW ranking AS (ORDER BY total DESC, entidad)
