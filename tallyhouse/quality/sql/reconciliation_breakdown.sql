WITH latest AS (SELECT max(_ingestion_date) FROM silver_counts),
terms AS (
  SELECT negative_sentinel_rows, quarantined_rows, quarantined_total, bronze_total_raw,
         bronze_total_raw - quarantined_total AS bronze_total_expected, silver_total, difference,
         (SELECT count(*) - count(cantidad) FROM $latest_silver) AS silver_cantidad_nulls
  FROM $quality_metrics WHERE ingestion_date = (FROM latest)
)
SELECT 'silver_nulls' AS section, column_name AS metric, null_count AS value
FROM $silver_nulls_by_date WHERE ingestion_date = (FROM latest) AND null_count > 0
UNION ALL
SELECT 'bronze_month_totals', mes_nombre, coalesce(sum(cantidad), 0)::BIGINT
FROM $month_names
LEFT JOIN (FROM $bronze_cells WHERE _ingestion_date = (FROM latest)) USING (mes_nombre)
GROUP BY mes_nombre
UNION ALL
SELECT 'silver_month_totals', coalesce(mes::TEXT, 'null'), coalesce(sum(cantidad), 0)::BIGINT
FROM $latest_silver GROUP BY mes
UNION ALL
SELECT 'totals', * FROM (UNPIVOT terms ON COLUMNS(*))
