WITH {{fitting_cities}},
facts AS (
    SELECT city_name, province_code, year(reference_period) AS year,
           TRY_CAST(CAST(avg_rent_cad AS VARCHAR) AS DECIMAL(10, 2)) AS rent
    FROM annual_rents SEMI JOIN fitting_cities USING (city_name, province_code)
    WHERE year BETWEEN 1000 AND 9999 AND unit_type IN (SELECT type_name FROM unit_types)
    QUALIFY row_number() OVER (PARTITION BY city_name, province_code, unit_type, year
                               ORDER BY reference_period DESC, rent DESC NULLS LAST) = 1
)
SELECT 'fact_rent' AS table_name, count(*) AS row_count,
       CAST(coalesce(sum(rent), 0) AS DECIMAL(20, 2)) AS rent_total,
       CAST(NULL AS BIGINT) AS rows_without_rate
FROM facts
UNION ALL SELECT 'dim_city', count(DISTINCT (city_name, province_code)), NULL, NULL FROM facts
UNION ALL SELECT 'dim_time', count(DISTINCT year), NULL, NULL FROM facts
UNION ALL SELECT 'dim_property_type', count(*), NULL, NULL FROM unit_types
UNION ALL
SELECT 'analytical_dataset', count(*), NULL,
       count(*) FILTER (WHERE year NOT IN (SELECT year(rate_date) FROM daily_rates
                                           WHERE isfinite(policy_rate)))
FROM facts
