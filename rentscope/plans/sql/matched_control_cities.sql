WITH {{panel}},
profiles AS (
    SELECT geo_id, treated, avg(rent) FILTER (WHERE year = 2009) AS x,
           avg(rent) FILTER (WHERE year = 2013) AS y, avg(rent) FILTER (WHERE year = 2017) AS z
    FROM two_bedroom GROUP BY 1, 2 HAVING x + y + z IS NOT NULL
)
SELECT treated_geo_id,
       row_number() OVER (PARTITION BY treated_geo_id ORDER BY distance, control_geo_id)
           AS match_rank,
       control_geo_id, distance
FROM (SELECT t.geo_id AS treated_geo_id, c.geo_id AS control_geo_id,
             sqrt((t.x - c.x) ** 2 + (t.y - c.y) ** 2 + (t.z - c.z) ** 2) AS distance
      FROM profiles t JOIN profiles c ON t.treated > c.treated)
QUALIFY match_rank <= 4
