-- What monthly_fact_upsert returns, apart from rent_id.
WITH {{reports}}
SELECT geo_id, unit_id, obs_year, obs_month, obs_id,
       CASE WHEN isfinite(avg_rent_cad) THEN avg_rent_cad END AS avg_rent_cad,
       CASE WHEN isfinite(vacancy_rate) THEN vacancy_rate END AS vacancy_rate,
       CASE WHEN year(reported_at) < 2023 THEN 'kept'
            WHEN min(year(reported_at)) OVER fact < 2023 THEN 'updated'
            ELSE 'inserted' END AS action
FROM listed_reports JOIN unit_types ON property_type = type_name
WINDOW fact AS (PARTITION BY geo_id, unit_id, obs_year, obs_month)
QUALIFY age = 1
