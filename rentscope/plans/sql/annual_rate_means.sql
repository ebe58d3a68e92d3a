WITH {{rate_responses}}
SELECT series_id, year(rate_date) AS year, count(*) AS observations, {{mean_rate}} AS avg_rate
FROM quoted_rates WHERE recency = 1 GROUP BY 1, 2
