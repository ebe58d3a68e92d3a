WITH {{reports}}
SELECT geo_id, unit_id, obs_year, obs_month, obs_id, rent AS avg_rent_cad, vacancy AS vacancy_rate
FROM listed_reports JOIN unit_types ON property_type = type_name
WHERE data_source IS NOT NULL
QUALIFY age = min(age) OVER (PARTITION BY geo_id, unit_id, obs_year, obs_month)
