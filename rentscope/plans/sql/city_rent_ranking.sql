SELECT *, row_number() OVER (ORDER BY mean_rent DESC NULLS LAST, city_name) AS position
FROM (SELECT city_name, count(*) FILTER (WHERE isfinite(avg_rent_cad)) AS rents,
             avg(avg_rent_cad) FILTER (WHERE isfinite(avg_rent_cad)) AS mean_rent
      FROM monthly_rents WHERE city_name IS NOT NULL GROUP BY 1)
