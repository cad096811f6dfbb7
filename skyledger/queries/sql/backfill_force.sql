-- The gold rows written by a backfill that fetches every day again.
WITH stored AS {{bronze}},
fetched AS {{fetched_bronze}},
raw AS (SELECT * FROM stored ANTI JOIN fetched USING (ingest_day) UNION ALL BY NAME SELECT * FROM fetched),
silver AS {{cleaned}},
touched AS (
    SELECT day FROM stored SEMI JOIN fetched USING (ingest_day)
    UNION
    SELECT CAST(timezone('UTC', date) + INTERVAL 8 HOUR AS DATE) FROM fetched
)
SELECT * FROM {{summarised}} WHERE day IN {{full_days}} AND day IN (SELECT day FROM touched)
