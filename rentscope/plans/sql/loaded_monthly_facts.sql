-- What monthly_warehouse_load returns, apart from the surrogate keys.
WITH {{checked_reports}}
SELECT city_name, province_code, province, population,
       printf('%d-%02d', obs_year, obs_month) AS year_month_label, (obs_month + 2) // 3 AS quarter,
       property_type AS type_name, rent AS avg_rent_cad, vacancy AS vacancy_rate, data_source
FROM monthly_facts
