SELECT ingestion_date, 'incidencia_delictiva_municipal' AS dataset_name, count(*) AS total_checks,
       count(*) FILTER (status = 'PASS') AS passed_checks,
       count(*) FILTER (status = 'FAIL') AS failed_checks, min(status) AS status,
       coalesce(string_agg(check_name, ',' ORDER BY position) FILTER (status = 'FAIL'), '')
         AS failed_names
FROM $checks_by_date
GROUP BY ingestion_date
