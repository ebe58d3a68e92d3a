SELECT DISTINCT experiment_id, user_id, nullif(arm, '') AS arm, converted,
       if(isnan(time_on_page), NULL, time_on_page) AS time_on_page
FROM experiment_users
