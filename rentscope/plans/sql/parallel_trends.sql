WITH {{panel}}
SELECT year, treated AS treatment_group, count(*) AS n, count(DISTINCT geo_id) AS city_count,
       avg(rent) AS mean_rent
FROM two_bedroom GROUP BY 1, 2
