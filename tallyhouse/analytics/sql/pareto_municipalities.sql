WITH curve AS (
  SELECT row_number() OVER ranking AS position, *,
         100 * sum(total) OVER ranking / nullif(sum(total) OVER (), 0) AS pct_acum
  FROM (SELECT cvegeo, sum(incidencia)::BIGINT AS total FROM monthly_counts GROUP BY 1)
  WHERE cvegeo IS NOT NULL
  WINDOW ranking AS (ORDER BY total DESC, cvegeo)
)
SELECT *, position <= 1 + (SELECT count(*) FROM curve WHERE pct_acum <= 80) AS in_core FROM curve
