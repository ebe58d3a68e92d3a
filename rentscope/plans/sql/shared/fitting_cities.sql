fitting_cities AS (
    SELECT * FROM cities
    WHERE length(city_name) <= 100 AND length(province) <= 50 AND length(province_code) <= 2
)
