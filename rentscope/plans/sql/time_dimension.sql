SELECT row_number() OVER (ORDER BY obs_year, obs_month) AS time_id,
       obs_year AS year, obs_month AS month, (obs_month + 2) // 3 AS quarter,
       printf('%d-%02d', obs_year, obs_month) AS year_month_label
FROM monthly_rents WHERE obs_year BETWEEN 1000 AND 9999 AND obs_month BETWEEN 1 AND 12
GROUP BY obs_year, obs_month
