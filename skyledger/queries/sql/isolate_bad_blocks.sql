-- The recorded blocks that cannot be loaded.
WITH answers AS {{named_blocks}}
SELECT answer_id AS block_id, location_idx, city, target_day, endpoint, reason
FROM {{judged}}
WHERE reason IS NOT NULL
