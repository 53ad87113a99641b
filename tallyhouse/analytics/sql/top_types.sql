SELECT row_number() OVER (ORDER BY sum(incidencia) DESC, tipo_delito)::INT AS position, tipo_delito,
       sum(incidencia)::BIGINT AS total
FROM monthly_counts WHERE tipo_delito IS NOT NULL GROUP BY tipo_delito
QUALIFY position <= 15
