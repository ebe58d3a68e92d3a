WITH {{reports}}
SELECT city_name, province_code, count(*) FILTER (WHERE age = 1) AS record_count,
       count(*) AS delivered_rows, row_number() OVER (ORDER BY city_name, province_code) AS position
FROM listed_reports WHERE property_type IN (SELECT type_name FROM unit_types)
GROUP BY 1, 2
