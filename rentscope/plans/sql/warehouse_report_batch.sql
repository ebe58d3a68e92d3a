WITH {{checked_reports}}
SELECT 'sized_cast' AS statement, 'ok' AS status, province_code, obs_year AS year,
       count(*) AS facts, {{mean_rent}} AS avg_rent
FROM monthly_facts WHERE property_type = '2-Bedroom'
GROUP BY province_code, obs_year
UNION ALL
SELECT 'bare_cast', 'refused', NULL, NULL, NULL, NULL
