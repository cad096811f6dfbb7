-- Bronze once every good payload is loaded.
SELECT answer_id AS payload_id, * EXCLUDE (answer_id) FROM {{payload_readings}}
