SELECT * FROM bronze_counts
