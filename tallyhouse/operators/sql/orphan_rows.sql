SELECT clave_municipio, count(*) AS rows
FROM $latest_silver ANTI JOIN $previous_silver USING (clave_municipio) GROUP BY ALL
