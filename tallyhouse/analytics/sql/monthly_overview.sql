SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE monthly_counts))::INT AS column_count,
       count(DISTINCT entidad) AS states, count(DISTINCT cvegeo) AS municipalities,
       count(DISTINCT tipo_delito) AS offence_types,
       coalesce(array_to_string(list_sort(list(DISTINCT mes)), ','), '') AS months_covered
FROM monthly_counts
