WITH {{participants}}
SELECT experiment_id, arm, count(*) AS users, avg(time_on_page) AS mean,
       stddev_samp(time_on_page) AS std, median(time_on_page) AS median,
       avg(least(greatest(time_on_page, 5), 300)) AS clamped_mean
FROM visits GROUP BY 1, 2
