UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM $latest_silver)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
