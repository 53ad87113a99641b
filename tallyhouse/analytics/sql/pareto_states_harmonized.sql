WITH states AS (SELECT * FROM $canonical_spellings WHERE column_name = 'entidad'),
harmonized AS (
  SELECT canonical AS entidad, incidencia FROM monthly_counts JOIN states ON entidad = spelling
)
SELECT * FROM (WITH monthly_counts AS (FROM harmonized) SELECT * FROM $pareto_states)
