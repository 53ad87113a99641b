SELECT * FROM monthly_counts
