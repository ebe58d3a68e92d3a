WITH {{reports}}
SELECT city_name, province, province_code, population, latitude, longitude,
       count(*) AS source_rows, count(*) OVER (PARTITION BY city_name, province_code) AS variants
FROM reports GROUP BY 1, 2, 3, 4, 5, 6
