WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
           list_dot_product(asked.vector, offered.vector)
               / (sqrt(list_dot_product(asked.vector, asked.vector))
                  * sqrt(list_dot_product(offered.vector, offered.vector))) AS score
    FROM usable AS asked
    JOIN usable AS offered
      ON len(asked.vector) = len(offered.vector) AND asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
