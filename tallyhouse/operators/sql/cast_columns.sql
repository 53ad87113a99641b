SELECT * REPLACE (anio::INT AS anio) FROM $conform_columns
