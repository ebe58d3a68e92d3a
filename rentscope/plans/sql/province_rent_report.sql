WITH {{reports}}
SELECT province_code, obs_year AS year, count(rent) AS rents, {{mean_rent}} AS avg_rent
FROM listed_reports
WHERE age = 1 AND property_type = '2-Bedroom' AND province_code IN ('BC', 'ON')
  AND obs_year IN (2017, 2019)
GROUP BY 1, 2
