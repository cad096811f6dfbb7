-- Each day's first ten cities in four rankings.
SELECT
    day,
    metric,
    CAST(row_number() OVER (
        PARTITION BY day, metric ORDER BY CASE metric WHEN 'coldest' THEN metric_value ELSE -metric_value END, city
    ) AS INTEGER) AS place,
    city,
    metric_value
FROM {{gold_daily}}
UNPIVOT (metric_value FOR metric IN (
    max_temperature AS hottest, min_temperature AS coldest, total_precipitation AS wettest,
    max_wind_gusts AS windiest
))
QUALIFY place <= 10
