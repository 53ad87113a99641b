SELECT count(*) FILTER (cantidad = 0) AS zero_rows,
       100 * zero_rows / nullif(count(*), 0) AS zero_pct,
       count(*) - zero_rows AS nonzero_rows, 100 * nonzero_rows / nullif(count(*), 0) AS nonzero_pct
FROM $latest_silver
