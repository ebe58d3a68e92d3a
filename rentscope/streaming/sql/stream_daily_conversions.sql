WITH {{participants}}
SELECT experiment_id, arm, CAST(exposed_at AS DATE) AS exposure_date, count(*) AS users,
       count(*) FILTER (WHERE converted = 1) AS conversions,
       count(*) FILTER (WHERE received_at > exposed_at + INTERVAL 24 HOURS) AS late_users
FROM outcomes GROUP BY 1, 2, 3
