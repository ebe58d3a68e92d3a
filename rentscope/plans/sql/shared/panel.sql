-- The panel, its rows with a rent and a group, the two-bedroom ones, and those with a rate.
annual_rates AS (
    SELECT year(rate_date) AS year, {{mean_rate}} AS rate
    FROM (SELECT rate_date, CAST(policy_rate AS VARCHAR) AS numeral
          FROM daily_rates WHERE isfinite(policy_rate))
    GROUP BY 1
),
panel AS (
    SELECT geo_id, unit_id, unit_type, c.city_name, c.province_code, treatment_group AS treated,
           year, CAST(year >= 2018 AS INT) AS post, rate,
           CASE WHEN isfinite(avg_rent_cad) THEN avg_rent_cad END AS rent
    FROM (SELECT DISTINCT *, year(reference_period) AS year FROM annual_rents)
    JOIN cities c USING (geo_id) LEFT JOIN annual_rates USING (year)
    WHERE year IS NOT NULL
),
observed AS (SELECT * FROM panel WHERE rent IS NOT NULL AND treated IN (0, 1)),
two_bedroom AS (SELECT * FROM observed WHERE unit_type = '2-Bedroom'),
rated AS (SELECT * FROM observed WHERE rate IS NOT NULL)
