-- The readings of both feeds.
SELECT 'daily' AS feed, * EXCLUDE (ingested_at) FROM {{payload_readings}}
UNION ALL
SELECT 'history' AS feed, * EXCLUDE (ingested_at, target_day, endpoint) FROM {{block_readings}}
