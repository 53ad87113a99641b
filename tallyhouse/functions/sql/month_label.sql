SELECT mes, count(*) AS occurrences, upper(mes_nombre[1]) || mes_nombre[2:3] AS mes_label
FROM $latest_silver LEFT JOIN $month_names USING (mes) GROUP BY ALL
