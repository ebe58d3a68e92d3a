-- The mart that a refresh from the feeds stores, without its ids.
{{rent_responses}}, {{rate_responses}}, {{fitting_cities}},
policy_rates AS (
    SELECT year(rate_date) AS year, {{mean_rate}} AS avg_policy_rate
    FROM quoted_rates WHERE series_id = 'POLICY' AND recency = 1 GROUP BY 1
),
kept_points AS (
    SELECT geo_id, unit_id, year(day) AS year, rent
    FROM rent_points WHERE structure_code = 3 AND recency = 1 AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, year(day)
                               ORDER BY day DESC, point_position DESC) = 1
        AND dense_rank() OVER (PARTITION BY response_id ORDER BY year(day) DESC) <= 20
),
mart AS (
    SELECT city_name, province_code, treatment_group, type_name, year,
           CAST(TRY_CAST(CAST(rent AS VARCHAR) AS DECIMAL(10, 2)) AS DOUBLE) AS avg_rent_cad,
           avg_policy_rate
    FROM kept_points JOIN fitting_cities USING (geo_id) JOIN unit_types USING (unit_id)
    LEFT JOIN policy_rates USING (year)
)
