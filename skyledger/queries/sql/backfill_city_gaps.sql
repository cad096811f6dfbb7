-- The fetched readings whose city and time bronze lacks.
SELECT * EXCLUDE (block_id, target_day, endpoint)
FROM {{history_fetch}}
ANTI JOIN weather_raw USING (city, date)
QUALIFY block_id = max(block_id) OVER (PARTITION BY city, date)
