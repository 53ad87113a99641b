WITH spanned AS (
  SELECT incidencia AS v, min(v) OVER () AS a, max(v) OVER () AS b
  FROM monthly_counts WHERE incidencia > 0
), binned AS (
  SELECT *, (CASE WHEN a = b THEN 1 WHEN v = b THEN 100
                  ELSE 1 + 100 * (v - a)::HUGEINT // (b - a) END)::INT AS bin
  FROM spanned
)
SELECT bin, a + (bin - 1) * (b - a) / 100 AS lo, a + bin * (b - a) / 100 AS hi, count(*) AS n
FROM binned GROUP BY ALL
