WITH nulls AS (
  SELECT ingestion_date, sum(null_count)::BIGINT AS null_values FROM $silver_nulls_by_date
  GROUP BY 1
)
SELECT ingestion_date, position, check_name,
       IF(coalesce(passed, observed = 0), 'PASS', 'FAIL') AS status,
       IF(position = 8, 'MEDIUM', 'HIGH') AS severity, observed
FROM $quality_metrics JOIN nulls USING (ingestion_date), LATERAL (
  VALUES (1, 'not_empty', silver_rows, silver_rows > 0),
         (2, 'required_columns', 0, NULL),
         (3, 'no_nulls_required_columns', null_values, NULL),
         (4, 'non_negative_cantidad', negative_rows, NULL),
         (5, 'month_range', invalid_month_rows, NULL),
         (6, 'year_range', min_year, min_year >= 2015),
         (7, 'unique_grain', duplicate_combinations, NULL),
         (8, 'catalog_cardinality', entities, entities = 32 AND municipalities >= 2400),
         (9, 'row_count_reconciliation', silver_rows - expected_silver_rows, NULL),
         (10, 'total_quantity_consistency', difference, NULL)
) checks(position, check_name, observed, passed)
