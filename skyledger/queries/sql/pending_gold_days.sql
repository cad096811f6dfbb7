-- Whether each day with readings is published, pending or held.
SELECT *, CASE
    WHEN day IN {{published_days}} THEN 'published' WHEN silver_rows >= rows_needed THEN 'pending' ELSE 'held'
END AS state
FROM (
    SELECT day, count(*) AS silver_rows, 16 * (SELECT count(*) FROM locations) AS rows_needed
    FROM {{bronze}}
    WHERE day IS NOT NULL
    GROUP BY day
)
