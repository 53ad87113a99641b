WITH series AS $municipality_series
SELECT a.clave_municipio, a.anio, a.mes, a.total, sum(b.total)::BIGINT AS rolling_total,
       count(*)::INT AS months_reported, avg(b.total) AS rolling_mean,
       (sum(b.total) FILTER (b.anio = a.anio))::BIGINT AS year_to_date
FROM series a JOIN series b
  ON a.clave_municipio = b.clave_municipio AND a.period - b.period BETWEEN 0 AND 11
GROUP BY 1, 2, 3, 4
