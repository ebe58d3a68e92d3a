-- Every query is measured against every row. For vectors of up to 64 coordinates.
WITH signs AS (
    SELECT vec_id, list_filter(generate_series(1, len(embedding)),
                               lambda place: embedding[place] > 0 AND NOT isnan(embedding[place])) AS ones
    FROM embeddings WHERE len(embedding) > 0
),
measured AS (
    SELECT q.vec_id AS query_id, n.vec_id AS neighbour_id,
           len(q.ones) + len(n.ones) - 2 * len(list_intersect(q.ones, n.ones)) AS distance
    FROM signs q, signs n WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS rank,
       neighbour_id, distance
FROM measured
QUALIFY rank <= 10
