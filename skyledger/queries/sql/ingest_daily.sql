-- The first fetch with rows of each day that bronze lacks.
SELECT ingested_at, ingest_day, * EXCLUDE (answer_id, ingested_at, ingest_day)
FROM (
    SELECT *, CAST(timezone('UTC', ingested_at) + INTERVAL 8 HOUR AS DATE) AS ingest_day FROM {{payload_readings}}
)
WHERE ingest_day NOT IN (SELECT ingest_day FROM {{bronze}})
QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY ingest_day)
