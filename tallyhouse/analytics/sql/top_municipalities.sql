SELECT row_number() OVER (ORDER BY sum(incidencia) DESC, cvegeo, municipio, entidad)::INT
  AS position,
       cvegeo, municipio, entidad, municipio || ' (' || entidad || ')' AS label,
       sum(incidencia)::BIGINT AS total
FROM monthly_counts
WHERE cvegeo || municipio || entidad IS NOT NULL
GROUP BY cvegeo, municipio, entidad
QUALIFY position <= 20
