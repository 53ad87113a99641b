SELECT count(*) AS row_count,
       (SELECT sum(null_count) FROM $monthly_column_profile)::BIGINT AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM monthly_counts)) AS duplicate_rows,
       count(*) FILTER (incidencia = 0) AS zero_rows,
       100 * zero_rows / nullif(row_count, 0) AS zero_pct,
       count(*) FILTER (incidencia != 0) AS nonzero_rows,
       100 * nonzero_rows / nullif(row_count, 0) AS nonzero_pct
FROM monthly_counts
