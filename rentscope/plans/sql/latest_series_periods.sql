SELECT geo_id, unit_id, reference_period,
       row_number() OVER (PARTITION BY geo_id, unit_id ORDER BY reference_period DESC) AS recency,
       year(reference_period) AS year, 1 AS month,
       max(avg_rent_cad) FILTER (WHERE isfinite(avg_rent_cad)) AS avg_rent_cad
FROM annual_rents WHERE reference_period IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY recency <= 20
