SELECT * FROM monthly_counts
WHERE tipo_delito IN (SELECT tipo_delito FROM $top_types WHERE position <= 5)
