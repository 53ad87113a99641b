SELECT anio, mes, count(*) AS cells, count(*) FILTER (change = 'added') AS added,
       count(*) FILTER (change = 'removed') AS removed,
       count(*) FILTER (change = 'revised') AS revised,
       coalesce(sum(old_cantidad), 0)::BIGINT AS old_total,
       coalesce(sum(new_cantidad), 0)::BIGINT AS new_total,
       100 * sum(abs(delta)) / nullif(old_total, 0) AS churn_pct
FROM $compared_cells GROUP BY anio, mes
