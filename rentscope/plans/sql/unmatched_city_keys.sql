SELECT source_table, city_name, province_code, count(*) AS row_count
FROM (SELECT 'monthly_rents' AS source_table, city_name, province_code FROM monthly_rents
      UNION ALL SELECT 'annual_rents', city_name, province_code FROM annual_rents)
ANTI JOIN cities USING (city_name, province_code)
GROUP BY 1, 2, 3
