SELECT *, {{chi_square_tail}} AS p_value, p_value < 0.05 AS unbalanced
FROM (SELECT experiment_id, count(*) - count(DISTINCT user_id) AS repeated_rows,
             count(DISTINCT user_id) FILTER (WHERE arm = 'A') AS users_a,
             count(DISTINCT user_id) FILTER (WHERE arm = 'B') AS users_b,
             count(DISTINCT user_id) - users_a - users_b AS users_other,
             (users_a - users_b) ** 2 / nullif(users_a + users_b, 0) AS chi_square
      FROM experiment_users GROUP BY 1)
