WITH worded AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
item_windows AS (
    SELECT id AS item_id, width, array_to_string(words[first:first + width - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0),
         unnest(range(1, len(words) - width + 2)) AS starts(first)
),
document_windows AS (
    SELECT id AS doc_id, width,
           unnest(range(1, len(words) - width + 2)) AS first,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
    FROM worded, (SELECT DISTINCT width FROM item_windows)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + width)) AS word
          FROM document_windows JOIN item_windows USING (width, passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON hits.doc_id = worded.id
WHERE NOT is_item
