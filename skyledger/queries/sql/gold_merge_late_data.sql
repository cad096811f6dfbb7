-- Gold after the late batches were merged in, with what became of each row.
WITH arrivals AS (SELECT city, day, ingested_at IN (SELECT ingested_at FROM silver_loads) AS early FROM {{bronze}})
SELECT *
FROM {{gold_daily}}
JOIN (
    SELECT
        city,
        day,
        CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM arrivals
    GROUP BY city, day
) USING (city, day)
