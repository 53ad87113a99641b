SELECT mes_nombre, coalesce(sum(cantidad), 0)::BIGINT AS total
FROM $month_names LEFT JOIN $unpivot_months USING (mes_nombre) GROUP BY ALL
