WITH variables(place, variable) AS (
  VALUES (1, 'anio'), (2, 'mes'), (3, 'incidencia'), (4, 'fecha'), (5, 'incidencia_positive')
), long AS (
  SELECT variable,
         [anio, mes, incidencia, epoch(fecha), IF(incidencia > 0, incidencia, NULL)][place] AS v
  FROM variables LEFT JOIN monthly_counts ON true
)
SELECT variable, count(v) AS n, avg(v) AS mean,
       IF(variable = 'fecha', NULL, stddev_samp(v)) AS stddev, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max_value
FROM long GROUP BY variable
