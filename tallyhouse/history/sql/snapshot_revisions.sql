SELECT * FROM $compared_cells WHERE old_cantidad IS DISTINCT FROM new_cantidad
