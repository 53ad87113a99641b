SELECT municipio, entidad, count(*) AS occurrences, municipio || ' (' || entidad || ')' AS label
FROM monthly_counts GROUP BY ALL
