SELECT * REPLACE (coalesce(cantidad, 0) AS cantidad) FROM $unpivot_months
