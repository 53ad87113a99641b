SELECT clave_municipio, (start // 12)::INT AS from_anio, (start % 12 + 1)::TINYINT AS from_mes,
       (stop // 12)::INT AS to_anio, (stop % 12 + 1)::TINYINT AS to_mes, stop - start + 1 AS months
FROM (
  SELECT clave_municipio, period + 1 AS start,
         lead(period) OVER (PARTITION BY clave_municipio ORDER BY period) - 1 AS stop
  FROM $municipality_series
)
WHERE stop >= start
