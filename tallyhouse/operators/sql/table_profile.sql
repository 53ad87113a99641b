WITH columns AS (
  SELECT column_name, row_number() OVER ()::INT AS position,
         replace(lower(column_type), 'varchar', 'string') AS data_type
  FROM (DESCRIBE bronze_counts)
), counts AS (
  UNPIVOT (SELECT [count(*), count(COLUMNS(*))] AS "\0" FROM $latest_bronze)
  ON COLUMNS(*) INTO NAME column_name VALUE n
)
SELECT columns.*, n[1] AS row_count, n[1] - n[2] AS null_count
FROM columns JOIN counts USING (column_name)
