-- The readings of all good landed payloads.
WITH answers AS (
    SELECT *, payload_id AS answer_id, fetched_at AS ingested_at, NULL AS target_day, NULL AS endpoint
    FROM {{parsed_payloads}}
    WHERE state = 'block'
)
SELECT * EXCLUDE (target_day, endpoint) FROM {{exploded}}
