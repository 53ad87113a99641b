SELECT count(*) AS states, 1 + count(*) FILTER (pct_acum <= 80) AS cutoff FROM $pareto_states
