SELECT 'monthly' AS batch, city_name, province_code, property_type AS unit_type,
       obs_year AS year, obs_month AS month,
       if(isnan(avg_rent_cad), NULL, avg_rent_cad) AS avg_rent_cad,
       if(isnan(vacancy_rate), NULL, vacancy_rate) AS vacancy_rate
FROM monthly_rents
UNION ALL
SELECT 'annual', city_name, province_code, unit_type, year(reference_period), 1,
       if(isnan(avg_rent_cad), NULL, avg_rent_cad), NULL
FROM annual_rents
