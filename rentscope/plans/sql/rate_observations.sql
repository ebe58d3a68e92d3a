WITH {{rate_responses}}
SELECT series_id, item_position, rate_date, CAST(numeral AS DOUBLE) AS rate
FROM quoted_rates WHERE recency = 1
