-- The profile of the table "profiled", with numeric summaries for the columns in "measures".
column_types AS (
    SELECT column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END
               AS data_type
    FROM (DESCRIBE SELECT * FROM profiled)
),
cell_values AS (
    SELECT *, CASE WHEN column_name IN (SELECT * FROM measures)
                    AND isfinite(TRY_CAST(text AS DOUBLE))
                   THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM profiled)
          ON COLUMNS(*) INTO NAME column_name VALUE text)
),
overview AS (
    SELECT column_name, data_type, (SELECT count(*) FROM profiled) AS row_count,
           (SELECT count(*) - count(DISTINCT profiled) FROM profiled) AS duplicate_rows,
           count(text) FILTER (WHERE data_type != 'double' OR text NOT LIKE '%nan') AS present,
           (SELECT count(*) FROM profiled) - present AS missing,
           avg(number) AS mean, stddev_samp(number) AS std, min(number) AS minimum,
           quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median,
           quantile_cont(number, 0.75) AS q3, max(number) AS maximum
    FROM column_types LEFT JOIN cell_values USING (column_name) GROUP BY 1, 2
)
