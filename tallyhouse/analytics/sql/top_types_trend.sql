SELECT mes, tipo_delito, sum(incidencia)::BIGINT AS total,
       ['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic']
         [greatest(mes, 0)] AS mes_label
FROM monthly_counts
WHERE tipo_delito IN (SELECT tipo_delito FROM $top_types WHERE position <= 5)
GROUP BY mes, tipo_delito
