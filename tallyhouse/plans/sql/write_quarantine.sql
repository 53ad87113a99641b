SELECT *, 'negative_or_null_cantidad_source_error' AS exclusion_reason
FROM $bronze_cells
WHERE cantidad IS NULL OR cantidad < 0
