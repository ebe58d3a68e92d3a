WITH {{participants}},
ranges AS (
    SELECT experiment_id, arm,
           CASE WHEN min(time_on_page) = max(time_on_page) THEN 0.5 ELSE 0 END AS widening,
           min(time_on_page) - widening AS lo, max(time_on_page) + widening AS hi
    FROM visits GROUP BY 1, 2
),
counts AS (
    SELECT experiment_id, arm, least(floor(30 * (time_on_page - lo) / (hi - lo)) + 1, 30) AS bin,
           count(*) AS users
    FROM visits JOIN ranges USING (experiment_id, arm) GROUP BY 1, 2, 3
)
SELECT experiment_id, arm, bin, lo + (hi - lo) * (bin - 1) / 30 AS bin_low,
       lo + (hi - lo) * bin / 30 AS bin_high, coalesce(users, 0) AS users
FROM (SELECT *, unnest(range(1, 31)) AS bin FROM ranges)
LEFT JOIN counts USING (experiment_id, arm, bin)
