-- The backdated readings of each past day, from the endpoint that has the day.
SELECT answer_id AS block_id, target_day, endpoint, * EXCLUDE (answer_id, target_day, endpoint)
FROM {{block_readings}}
SEMI JOIN (SELECT day AS target_day, endpoint FROM {{span_days}}) USING (target_day, endpoint)
