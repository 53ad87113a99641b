-- Stands in for the monthly table, so that its statements can be put to silver.
SELECT *, coalesce(cantidad, 0) AS incidencia FROM $latest_silver
