SELECT row_number() OVER (ORDER BY total DESC, bien_juridico)::INT AS position, *,
       100 * total / nullif(sum(total) OVER (), 0) AS pct
FROM (SELECT bien_juridico, sum(incidencia)::BIGINT AS total FROM monthly_counts GROUP BY 1)
WHERE bien_juridico IS NOT NULL
