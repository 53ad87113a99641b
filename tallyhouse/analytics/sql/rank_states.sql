SELECT row_number() OVER (ORDER BY sum(incidencia), entidad)::INT AS position, entidad,
       sum(incidencia)::BIGINT AS total
FROM monthly_counts WHERE entidad IS NOT NULL GROUP BY entidad
