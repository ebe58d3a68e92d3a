WITH {{participants}},
arms AS (
    SELECT experiment_id, arm, count(*) AS users,
           count(*) FILTER (WHERE converted = 1) AS conversions,
           conversions / users AS rate, CAST(1.959963984540054 AS DOUBLE) AS z,
           (rate + z * z / (2 * users)) / (1 + z * z / users) AS centre,
           z * sqrt(rate * (1 - rate) / users + (z / (2 * users)) ** 2) / (1 + z * z / users)
               AS margin
    FROM outcomes GROUP BY 1, 2
)
SELECT experiment_id, arm, users, conversions, rate,
       CASE WHEN conversions = 0 THEN 0 ELSE centre - margin END AS ci_low,
       CASE WHEN conversions = users THEN 1 ELSE centre + margin END AS ci_high,
       rate - ci_low AS error_low, ci_high - rate AS error_high
FROM arms
