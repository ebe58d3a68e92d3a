WITH {{checked_reports}},
offences AS (
    SELECT unnest(broken) AS rule FROM (SELECT DISTINCT obs_id, broken FROM checked_reports)
    UNION ALL
    SELECT 'unique_city' FROM reports WHERE city_name || province_code IS NOT NULL
    GROUP BY city_name, province_code
    HAVING count(DISTINCT (province, population, latitude, longitude)) > 1
    UNION ALL
    SELECT 'unique_fact' FROM reports
    WHERE city_name || province_code || obs_year || obs_month || property_type IS NOT NULL
    GROUP BY city_name, province_code, obs_year, obs_month, property_type
    HAVING count(DISTINCT obs_id) > 1
)
SELECT rules.rule, count(offences.rule) AS violations, violations = 0 AS passed
FROM (SELECT unnest(['not_null', 'length', 'month_range', 'year_range', 'type_reference',
                     'rent_precision', 'vacancy_precision', 'position_precision', 'unique_city',
                     'unique_fact']) AS rule) rules
LEFT JOIN offences ON rules.rule = offences.rule
GROUP BY 1
