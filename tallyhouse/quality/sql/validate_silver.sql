WITH gate AS (
  SELECT list_position([9, 2, 4, 5, 7], position) AS position, check_name, observed, status
  FROM $latest_checks WHERE position IN (9, 2, 4, 5, 7)
)
SELECT *, position IS NOT DISTINCT FROM (SELECT min(position) FROM gate WHERE status = 'FAIL')
            AS first_failure
FROM gate
