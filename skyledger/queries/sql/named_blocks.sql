-- Each recorded block once, with its city and its backdated stamp.
SELECT
    block_id AS answer_id,
    timezone('UTC', target_day - INTERVAL 8 HOUR) AS ingested_at,
    location_idx, city, target_day, endpoint, start_s, end_s, interval_s, hourly.*
FROM (SELECT DISTINCT ON (block_id) * FROM hourly_blocks)
LEFT JOIN locations USING (location_idx)
