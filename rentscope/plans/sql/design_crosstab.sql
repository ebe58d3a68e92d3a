WITH {{panel}}
SELECT treated AS treatment_group, nullif(count(*) FILTER (WHERE post = 0), 0) AS pre_rows,
       nullif(count(*) FILTER (WHERE post = 1), 0) AS post_rows,
       count(*) - count(rate) AS without_rate, count(rate + rent) AS complete_rows
FROM panel WHERE treated IN (0, 1) GROUP BY 1
