SELECT * FROM $latest_bronze
