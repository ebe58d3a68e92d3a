SELECT column_name, value_text, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) AS count_rank
FROM (UNPIVOT (SELECT CAST(COLUMNS(['reference_period', 'symbol_code', 'city_name']) AS VARCHAR)
               FROM annual_rents)
      ON COLUMNS(*) INTO NAME column_name VALUE value_text)
GROUP BY 1, 2
