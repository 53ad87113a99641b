SELECT * FROM $latest_silver
