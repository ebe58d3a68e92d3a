SELECT count(*) AS row_count, count(DISTINCT city_name) AS city_names,
       count(DISTINCT province_code) AS province_codes,
       count(DISTINCT property_type) AS property_types,
       count(DISTINCT (city_name, province_code))
           FILTER (WHERE city_name IS NOT NULL AND province_code IS NOT NULL) AS city_keys,
       min(obs_year) AS first_year, max(obs_year) AS last_year
FROM monthly_rents
