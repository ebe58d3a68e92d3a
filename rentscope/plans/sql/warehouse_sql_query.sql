SELECT c.province_code, type_name, year(reference_period) AS year, count(*) AS row_count,
       count(DISTINCT geo_id) AS city_count,
       avg(avg_rent_cad) FILTER (WHERE isfinite(avg_rent_cad)) AS mean_rent,
       min(avg_rent_cad) FILTER (WHERE isfinite(avg_rent_cad)) AS min_rent,
       max(avg_rent_cad) FILTER (WHERE isfinite(avg_rent_cad)) AS max_rent
FROM annual_rents JOIN cities c USING (geo_id) JOIN unit_types USING (unit_id)
WHERE reference_period IS NOT NULL GROUP BY 1, 2, 3
