WITH {{reports}}
SELECT *,
       row_number() OVER (ORDER BY avg_rent DESC NULLS FIRST, city_name, province_code) AS position
FROM (SELECT city_name, province_code, {{mean_rent}} AS avg_rent, {{mean_vacancy}} AS avg_vacancy
      FROM listed_reports WHERE age = 1 AND obs_year = 2024 AND property_type = '2-Bedroom'
      GROUP BY 1, 2)
