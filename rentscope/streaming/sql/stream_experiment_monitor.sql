WITH {{participants}}
SELECT experiment_id, arm, count(*) AS users,
       count(*) FILTER (WHERE converted IN (0, 1)) AS outcomes,
       count(*) FILTER (WHERE converted = 1) AS conversions,
       avg(converted) FILTER (WHERE converted IN (0, 1)) AS rate,
       avg(time_on_page) FILTER (WHERE isfinite(time_on_page)) AS mean_time,
       stddev_samp(time_on_page) FILTER (WHERE isfinite(time_on_page)) AS std_time
FROM participants GROUP BY 1, 2
