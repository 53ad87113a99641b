SELECT * FROM $latest_silver
WHERE list_count(list_value(UNPACK(COLUMNS(*)::TEXT))) < 20
   OR cantidad < 0 OR mes < 1 OR mes > 12 OR anio < 2015
