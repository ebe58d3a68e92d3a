-- Monthly reports with NaN as null, their rounded measures, and each one's age among the
-- versions of its fact.
reports AS (
    SELECT *,
           TRY_CAST(CAST(avg_rent_cad AS VARCHAR) AS DECIMAL(10, 2)) AS rent,
           TRY_CAST(CAST(vacancy_rate AS VARCHAR) AS DECIMAL(5, 2)) AS vacancy,
           row_number() OVER (
               PARTITION BY city_name, province_code, obs_year, obs_month, property_type
               ORDER BY reported_at DESC, obs_id DESC) AS age
    FROM (SELECT * REPLACE (if(isnan(avg_rent_cad), NULL, avg_rent_cad) AS avg_rent_cad,
                            if(isnan(vacancy_rate), NULL, vacancy_rate) AS vacancy_rate,
                            if(isnan(latitude), NULL, latitude) AS latitude,
                            if(isnan(longitude), NULL, longitude) AS longitude)
          FROM monthly_rents)
),
listed_reports AS (
    SELECT reports.*, geo_id FROM reports JOIN cities USING (city_name, province_code)
    WHERE obs_year IS NOT NULL AND obs_month BETWEEN 1 AND 12
)
