-- The double difference of "outcome" within each "label" of the rows of "compared".
cells AS (
    SELECT label, treated, post, count(*) AS size, avg(outcome) AS mean,
           CASE WHEN min(outcome) < max(outcome) THEN var_pop(outcome) * count(*) END AS squares
    FROM compared GROUP BY 1, 2, 3
),
estimates AS (
    SELECT label, CAST(sum(size) AS BIGINT) AS n, n - 4 AS df,
           CASE WHEN count(*) = 4 THEN sum(CASE WHEN treated = post THEN mean ELSE -mean END) END
               AS estimate,
           CASE WHEN count(*) = 4 THEN sqrt(sum(squares) / df * sum(1 / size)) END AS std_error
    FROM cells GROUP BY 1
)
