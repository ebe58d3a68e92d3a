WITH found AS (
    SELECT EXISTS (SELECT 1 FROM cities c
                   WHERE c.city_name = m.city_name AND c.province_code = m.province_code) AS city,
           coalesce(obs_year BETWEEN 2015 AND 2024 AND obs_month BETWEEN 1 AND 12, false) AS period,
           EXISTS (SELECT 1 FROM unit_types WHERE type_name = m.property_type) AS size
    FROM monthly_rents m
)
SELECT 1 AS step, 'city' AS lookup, count(*) AS row_count,
       count(*) FILTER (WHERE city) AS matched, count(*) FILTER (WHERE NOT city) AS unmatched,
       count(*) FILTER (WHERE NOT city) AS unmatched_so_far
FROM found
UNION ALL
SELECT 2, 'time', count(*), count(*) FILTER (WHERE period), count(*) FILTER (WHERE NOT period),
       count(*) FILTER (WHERE NOT (city AND period))
FROM found
UNION ALL
SELECT 3, 'property_type', count(*), count(*) FILTER (WHERE size), count(*) FILTER (WHERE NOT size),
       count(*) FILTER (WHERE NOT (city AND period AND size))
FROM found
