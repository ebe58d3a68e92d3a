WITH {{panel}},
centred AS (
    SELECT post - avg(post) OVER city AS x1, treated * (post - avg(post) OVER city) AS x2,
           rate - avg(rate) OVER city AS x3, rent - avg(rent) OVER city AS y, geo_id
    FROM rated WINDOW city AS (PARTITION BY geo_id)
),
sums AS (
    SELECT count(*) AS n, count(DISTINCT geo_id) AS city_count, n - city_count - 3 AS df,
           sum(x1 * x1) AS a, sum(x1 * x2) AS b, sum(x1 * x3) AS c,
           sum(x2 * x2) AS d, sum(x2 * x3) AS e, sum(x3 * x3) AS f,
           sum(x1 * y) AS y1, sum(x2 * y) AS y2, sum(x3 * y) AS y3, sum(y * y) AS yy
    FROM centred
),
-- The inverse of the three-by-three cross-product matrix, by cofactors.
solved AS (
    SELECT *, d * f - e * e AS c11, c * e - b * f AS c12, b * e - c * d AS c13,
           a * f - c * c AS c22, b * c - a * e AS c23, a * d - b * b AS c33,
           CASE WHEN f > 1e-12 AND a * c11 + b * c12 + c * c13 > 1e-11 * a * d * f
                THEN a * c11 + b * c12 + c * c13 END AS det,
           (c11 * y1 + c12 * y2 + c13 * y3) / det AS b1,
           (c12 * y1 + c22 * y2 + c23 * y3) / det AS b2,
           (c13 * y1 + c23 * y2 + c33 * y3) / det AS b3
    FROM sums
),
terms AS (
    SELECT *, yy - b1 * y1 - b2 * y2 - b3 * y3 AS ssr, df > 0 AND ssr > 1e-11 * yy AS identified,
           unnest(['post', 'treated_post', 'rate']) AS term, unnest([b1, b2, b3]) AS coefficient,
           unnest([c11, c22, c33]) AS cofactor
    FROM solved
)
SELECT term, n, city_count, estimate, std_error, {{student_tails}} AS p_value
FROM (SELECT *, CASE WHEN identified THEN coefficient END AS estimate,
             CASE WHEN identified THEN sqrt(ssr / df * cofactor / det) END AS std_error,
             estimate / std_error AS t
      FROM terms)
