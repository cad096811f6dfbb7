-- The rows of the four tables after the setup.
SELECT 'bronze' AS layer, 'weather_raw' AS table_name, count(*) AS row_count FROM weather_raw
UNION ALL
SELECT 'bronze', 'check_log', count(*) FROM check_log
UNION ALL
VALUES ('silver', 'weather_cleaned', 0), ('gold', 'weather_daily', 0)
