SELECT monthly.mes_nombre, count(*) AS occurrences, months.mes
FROM monthly_counts monthly
LEFT JOIN $month_names months ON lower(monthly.mes_nombre) = months.mes_nombre
GROUP BY ALL
