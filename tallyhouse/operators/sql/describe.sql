WITH variables(place, variable) AS (VALUES (1, 'anio'), (2, 'mes'), (3, 'cantidad')),
long AS (
  SELECT variable, [anio, mes, cantidad][place]::DOUBLE AS v
  FROM variables LEFT JOIN $latest_silver ON true
)
SELECT variable, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max_value
FROM long GROUP BY variable
