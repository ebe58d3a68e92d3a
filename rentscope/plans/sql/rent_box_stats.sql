WITH rents AS (
    SELECT property_type, avg_rent_cad AS rent,
           list_position(['Bachelor', '1-Bedroom', '2-Bedroom', '3-Bedroom'], property_type)
               AS type_order
    FROM monthly_rents WHERE isfinite(avg_rent_cad) AND type_order IS NOT NULL
),
quartiles AS (
    SELECT type_order, quantile_cont(rent, 0.25) AS q1, quantile_cont(rent, 0.5) AS median,
           quantile_cont(rent, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM rents GROUP BY 1
)
SELECT property_type, type_order, count(*) AS n, q1, median, q3,
       min(rent) FILTER (WHERE rent >= low_fence) AS whisker_low,
       max(rent) FILTER (WHERE rent <= high_fence) AS whisker_high,
       count(*) FILTER (WHERE rent NOT BETWEEN low_fence AND high_fence) AS outliers
FROM rents JOIN quartiles USING (type_order) GROUP BY ALL
