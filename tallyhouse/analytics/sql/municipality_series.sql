SELECT clave_municipio, anio, mes, period, sum(cantidad)::BIGINT AS total
FROM $reported_silver WHERE clave_municipio IS NOT NULL GROUP BY ALL
