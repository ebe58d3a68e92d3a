WITH {{rate_responses}}
SELECT series_id, year(rate_date) AS year, count(*) AS days, {{mean_rate}} AS avg_rate
FROM (SELECT * FROM quoted_rates
      QUALIFY row_number() OVER (PARTITION BY series_id, rate_date
                                 ORDER BY recency, item_position DESC) = 1)
GROUP BY 1, 2
