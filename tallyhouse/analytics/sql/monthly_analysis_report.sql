SELECT total,
       (SELECT entidad FROM $pareto_states WHERE position = 1) AS leading_state,
       (SELECT tipo_delito FROM $top_types WHERE position = 1) AS leading_type,
       (SELECT bien_juridico FROM $legal_interest_shares WHERE position = 1)
         AS leading_legal_interest,
       (SELECT mes FROM monthly_counts GROUP BY mes ORDER BY sum(incidencia) DESC, mes LIMIT 1)
         AS peak_month,
       (SELECT entidad FROM $rank_states_for_type t ORDER BY t.total DESC, entidad LIMIT 1)
         AS leading_homicide_state,
       100 * (SELECT sum(t.total) FROM $pareto_states t WHERE position <= 10) / nullif(total, 0)
         AS top_states_pct,
       100 * (SELECT sum(t.total) FROM $top_municipalities t) / nullif(total, 0)
         AS top_municipalities_pct
FROM (SELECT coalesce(sum(incidencia), 0)::BIGINT AS total FROM monthly_counts)
