WITH {{cubes}}
SELECT term, product_id,
       row_number() OVER (PARTITION BY term, product_id ORDER BY member_position) AS match_rank,
       member_id, member_name
FROM members
JOIN (SELECT DISTINCT city_name AS term FROM cities) ON contains(lower(member_name), lower(term))
WHERE dimension_position = 1
QUALIFY match_rank <= 5
