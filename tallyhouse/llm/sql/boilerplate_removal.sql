WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
          FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))
),
common AS (
    SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 10
),
cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (common.bare IS NULL), '') AS text,
           count(common.bare) AS n_removed
    FROM lines LEFT JOIN common ON lines.bare = common.bare
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
