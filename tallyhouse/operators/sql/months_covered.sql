SELECT DISTINCT mes FROM $latest_silver ORDER BY mes
