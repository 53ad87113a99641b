SELECT clave_municipio, anio, sum(population) AS people
FROM census_areas WHERE population > 0 GROUP BY ALL
