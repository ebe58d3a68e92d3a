SELECT obs_id, nullif(city_name, '') AS city_name, nullif(province, '') AS province,
       nullif(province_code, '') AS province_code, population,
       if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude,
       obs_year, obs_month, nullif(property_type, '') AS property_type,
       if(isnan(avg_rent_cad), NULL, avg_rent_cad) AS avg_rent_cad,
       if(isnan(vacancy_rate), NULL, vacancy_rate) AS vacancy_rate,
       nullif(data_source, '') AS data_source, reported_at
FROM monthly_rents
