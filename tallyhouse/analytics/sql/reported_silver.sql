SELECT *, 12 * anio::BIGINT + mes - 1 AS period FROM $latest_silver
WHERE anio >= 2015 AND mes BETWEEN 1 AND 12 AND cantidad >= 0
