SELECT province_code, make_date(obs_year, obs_month, 1) AS month_start,
       count(*) FILTER (WHERE isfinite(vacancy_rate)) AS reports,
       avg(vacancy_rate) FILTER (WHERE isfinite(vacancy_rate)) AS mean_vacancy
FROM monthly_rents
WHERE property_type = '2-Bedroom' AND province_code IS NOT NULL
  AND obs_year BETWEEN 1000 AND 9999 AND obs_month BETWEEN 1 AND 12
GROUP BY 1, 2
