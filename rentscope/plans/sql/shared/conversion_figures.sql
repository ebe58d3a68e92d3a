count(*) FILTER (WHERE arm = 'A') AS users_a, count(*) FILTER (WHERE arm = 'B') AS users_b,
avg(converted) FILTER (WHERE arm = 'A') AS rate_a,
avg(converted) FILTER (WHERE arm = 'B') AS rate_b,
rate_b - rate_a AS lift,
1.96 * sqrt(rate_a * (1 - rate_a) / users_a + rate_b * (1 - rate_b) / users_b) AS margin,
2 * (asin(sqrt(rate_b)) - asin(sqrt(rate_a))) AS effect_size
