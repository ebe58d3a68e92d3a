-- Monthly reports with the row rules that they break, and the facts of those that break none.
{{reports}},
checked_reports AS (
    SELECT *, list_filter([
        CASE WHEN city_name || province || province_code || property_type || data_source IS NULL
               OR obs_year IS NULL OR obs_month IS NULL THEN 'not_null' END,
        CASE WHEN length(city_name) > 100 OR length(province) > 50 OR length(province_code) > 2
               OR length(data_source) > 100 THEN 'length' END,
        CASE WHEN obs_month NOT BETWEEN 1 AND 12 THEN 'month_range' END,
        CASE WHEN obs_year NOT BETWEEN 1000 AND 9999 THEN 'year_range' END,
        CASE WHEN property_type IS NOT NULL
              AND property_type NOT IN (SELECT type_name FROM unit_types) THEN 'type_reference' END,
        CASE WHEN avg_rent_cad IS NOT NULL AND rent IS NULL THEN 'rent_precision' END,
        CASE WHEN vacancy_rate IS NOT NULL AND vacancy IS NULL THEN 'vacancy_precision' END,
        CASE WHEN abs(latitude) >= 999.9999995 OR abs(longitude) >= 999.9999995
             THEN 'position_precision' END
    ], lambda name: name IS NOT NULL) AS broken
    FROM reports
),
monthly_facts AS (
    SELECT city_name, province_code, obs_year, obs_month, property_type, rent, vacancy, data_source,
           first_value(province) OVER by_city AS province,
           first_value(population) OVER by_city AS population
    FROM checked_reports WHERE len(broken) = 0
    WINDOW by_city AS (PARTITION BY city_name, province_code ORDER BY reported_at DESC, obs_id DESC)
    QUALIFY age = min(age) OVER (PARTITION BY city_name, province_code, obs_year, obs_month,
                                              property_type)
)
