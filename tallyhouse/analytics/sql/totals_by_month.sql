SELECT mes, mes_nombre, sum(incidencia)::BIGINT AS total FROM monthly_counts GROUP BY ALL
