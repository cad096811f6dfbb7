-- The city days on which published gold and bronze disagree.
WITH readings AS (SELECT city, day, ingested_at FROM {{bronze}}),
pairs AS (
    SELECT city, day, count(id) AS gold_rows, max(loaded_at) AS loaded_at
    FROM (SELECT city, day FROM readings UNION SELECT city, day FROM gold_keys)
    LEFT JOIN gold_keys USING (city, day)
    WHERE city IS NOT NULL AND day IN {{published_days}}
    GROUP BY city, day
)
SELECT
    city, day, gold_rows, count(ingested_at) AS raw_rows, loaded_at,
    count(*) FILTER (ingested_at > loaded_at) AS late_rows
FROM pairs
LEFT JOIN readings USING (city, day)
GROUP BY city, day, gold_rows, loaded_at
HAVING gold_rows <> 1 OR raw_rows = 0 OR late_rows > 0
