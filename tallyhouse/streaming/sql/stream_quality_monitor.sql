SELECT _ingestion_date AS ingestion_date, _source_file AS source_file, count(*) AS row_count,
       count(*) FILTER (has_null) AS null_rows, count(*) FILTER (cantidad < 0) AS negative_rows,
       count(*) FILTER (mes < 1 OR mes > 12) AS invalid_month_rows,
       count(*) FILTER (anio < 2015) AS early_year_rows,
       IF(null_rows + negative_rows + invalid_month_rows + early_year_rows = 0, 'PASS', 'FAIL')
         AS status
FROM (
  SELECT *, list_count(list_value(UNPACK(COLUMNS(*)::TEXT))) < 20 AS has_null FROM silver_counts
)
GROUP BY 1, 2
