SELECT a.geo_id, city_name, a.province, province_code, unit_type, reference_period,
       if(isnan(avg_rent_cad), NULL, avg_rent_cad) AS avg_rent_cad, population,
       if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude, treatment_group,
       CASE WHEN c.geo_id IS NULL THEN 'left_only' ELSE 'both' END AS match_status
FROM annual_rents a LEFT JOIN cities c USING (city_name, province_code)
