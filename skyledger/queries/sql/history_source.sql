-- Each request for a past day, and the blocks recorded for it.
SELECT DISTINCT target_day, endpoint, location_idx, city, block_id
FROM (SELECT day AS target_day, endpoint, location_idx, city FROM {{span_days}}, locations)
LEFT JOIN hourly_blocks USING (target_day, endpoint, location_idx)
