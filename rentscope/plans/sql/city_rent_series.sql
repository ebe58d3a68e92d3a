WITH {{reports}}
SELECT city_name, province_code, make_date(obs_year, obs_month, 1) AS month_start,
       CASE WHEN isfinite(avg_rent_cad) THEN avg_rent_cad END AS avg_rent_cad
FROM reports
WHERE age = 1 AND property_type = '2-Bedroom' AND city_name || province_code IS NOT NULL
  AND obs_year BETWEEN 1000 AND 9999 AND obs_month BETWEEN 1 AND 12
