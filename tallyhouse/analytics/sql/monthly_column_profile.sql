WITH columns AS (
  SELECT column_name, row_number() OVER ()::INT AS position,
         CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END
                AS data_type
  FROM (DESCRIBE monthly_counts)
), counts AS (
  UNPIVOT (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM monthly_counts
  ) ON COLUMNS(*) INTO NAME column_name VALUE n
)
SELECT columns.*, n[1] AS row_count, n[1] - n[2] AS null_count, n[3] AS distinct_count
FROM columns JOIN counts USING (column_name)
