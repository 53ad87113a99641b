SELECT clave_municipio, tipo_delito, anio, mes, total, n::INT AS baseline_months,
       s / n AS baseline_mean, (total - s / n) / greatest(1, deviation) AS z_score
FROM (
  SELECT *, count(*) OVER baseline AS n, sum(total) OVER baseline AS s,
         sum(total::HUGEINT * total) OVER baseline AS q,
         stddev_samp(total) OVER baseline AS deviation
  FROM $pair_series
  WINDOW baseline AS (
    PARTITION BY clave_municipio, tipo_delito ORDER BY period
    RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING
  )
)
WHERE n >= 6 AND n * total - s > 3 * n
  AND (n * total - s) * (n * total - s) * (n - 1) > 9 * n * (n * q - s * s)
