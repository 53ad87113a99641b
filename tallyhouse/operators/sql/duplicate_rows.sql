SELECT count(*) - count(DISTINCT bronze) AS duplicate_rows FROM $latest_bronze bronze
