-- Both regressions on the rows of "rated", without matrices. The baseline fits the four cell
-- means; the rate's slope comes from the variation within the cells (Frisch-Waugh-Lovell).
cells AS (
    SELECT treated, post, count(*) AS size, avg(rent) AS mean_rent, avg(rate) AS mean_rate,
           regr_syy(rent, rate) AS syy, regr_sxy(rent, rate) AS sxy, regr_sxx(rent, rate) AS sxx
    FROM rated GROUP BY 1, 2
),
fits AS (
    SELECT model, k, n, sxx, sst,
           CASE WHEN k = 4 THEN 0 WHEN sxx > 1e-12 THEN sxy / sxx END AS slope,
           CASE WHEN cell_count = 4 AND n > k AND syy - slope * sxy > 1e-11 * sst
                THEN syy - slope * sxy END AS ssr,
           CASE WHEN ssr IS NOT NULL THEN n - k END AS df
    FROM (SELECT *, unnest(['baseline', 'controlled']) AS model, unnest([4, 5]) AS k,
                 (SELECT var_pop(rent) * count(*) FROM rated) AS sst
          FROM (SELECT count(*) AS cell_count, CAST(coalesce(sum(size), 0) AS BIGINT) AS n,
                       sum(syy) AS syy, sum(sxy) AS sxy, sum(sxx) AS sxx FROM cells))
),
contrasts AS (
    SELECT term, sum(sign * mean_rent) AS of_rent, sum(sign * mean_rate) AS of_rate,
           sum(1 / size) AS spread
    FROM (VALUES ('intercept', 0, 0, 1), ('treated', 1, 0, 1), ('treated', 0, 0, -1),
                 ('post', 0, 1, 1), ('post', 0, 0, -1),
                 ('treated_post', 1, 1, 1), ('treated_post', 1, 0, -1),
                 ('treated_post', 0, 1, -1), ('treated_post', 0, 0, 1))
         AS signs(term, treated, post, sign)
    LEFT JOIN cells USING (treated, post) GROUP BY 1
    UNION ALL SELECT 'rate', 0, -1, 0
),
estimates AS (
    SELECT model, term, n, df, CASE WHEN df > 0 THEN of_rent - slope * of_rate END AS estimate,
           sqrt(ssr / df * (spread + CASE WHEN k = 5 THEN of_rate ** 2 / sxx ELSE 0 END))
               AS std_error
    FROM fits JOIN contrasts ON k = 5 OR term != 'rate'
)
