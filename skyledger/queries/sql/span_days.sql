-- The days from 1 January 2024 to the one before the export, and the endpoint that has each.
SELECT day, CASE WHEN DATE '2024-03-01' - day >= 5 THEN 'archive' ELSE 'forecast' END AS endpoint
FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-02-29', INTERVAL 1 DAY)) AS DATE) AS day)
