WITH boxed AS (
  SELECT incidencia AS v, quantile_cont(v, [0.25, 0.5, 0.75]) OVER () AS q,
         v BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
  FROM monthly_counts WHERE incidencia > 0
)
SELECT count(*) AS n, max(q[1]) AS q1, max(q[2]) AS median, max(q[3]) AS q3,
       min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM boxed
