SELECT cvegeo, mes, tipo_delito, subtipo_delito, modalidad, incidencia,
       quantile_cont(incidencia, 0.25) OVER (PARTITION BY tipo_delito) AS q1,
       quantile_cont(incidencia, 0.75) OVER (PARTITION BY tipo_delito) AS q3
FROM monthly_counts
WHERE incidencia > 0 AND tipo_delito IS NOT NULL
QUALIFY incidencia < q1 - 1.5 * (q3 - q1) OR incidencia > q3 + 1.5 * (q3 - q1)
