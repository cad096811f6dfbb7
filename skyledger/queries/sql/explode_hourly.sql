-- One row per time step of every good recorded block.
SELECT answer_id AS block_id, * EXCLUDE (answer_id, ingested_at) FROM {{block_readings}}
