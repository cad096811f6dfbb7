-- The store after each daily run of a new warehouse that replays the recorded fetches.
WITH fetched AS MATERIALIZED (
    SELECT
        *,
        CAST(timezone('UTC', ingested_at) + INTERVAL 8 HOUR AS DATE) AS ingest_day,
        CAST(timezone('UTC', date) + INTERVAL 8 HOUR AS DATE) AS day
    FROM {{payload_readings}}
),
batches AS MATERIALIZED (SELECT * FROM fetched QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY ingest_day)),
published AS (
    SELECT day, min(ingested_at) AS published_at
    FROM (SELECT day, ingested_at, count(*) OVER (PARTITION BY day ORDER BY ingested_at) AS so_far FROM batches)
    WHERE so_far >= 16 * (SELECT count(*) FROM locations)
    GROUP BY day
),
gold AS (
    SELECT DISTINCT city, day, published_at FROM batches JOIN published USING (day) WHERE ingested_at <= published_at
),
scores AS (
    SELECT ingested_at, count(*) FILTER (status = 'PASS') AS passed
    FROM {{checked}} JOIN (SELECT DISTINCT ingest_day, ingested_at FROM batches) USING (ingest_day)
    GROUP BY ingested_at
)
SELECT
    run_at,
    (SELECT count(*) FROM fetched WHERE ingested_at = run_at) AS fetched_rows,
    (SELECT count(DISTINCT city) FROM locations)
        - (SELECT count(DISTINCT city) FROM fetched WHERE ingested_at = run_at) AS failed_cities,
    (SELECT count(*) FROM batches WHERE ingested_at <= run_at) AS bronze_rows,
    (SELECT count(*) FROM batches WHERE ingested_at <= run_at) AS silver_rows,
    (SELECT count(*) FROM gold WHERE published_at <= run_at) AS gold_rows,
    5 * row_number() OVER (ORDER BY run_at) AS audit_rows,
    CAST(coalesce(
        (SELECT arg_max(passed, ingested_at) FROM scores WHERE ingested_at <= run_at),
        (SELECT CASE WHEN count(*) > 0 THEN 3 ELSE 5 END FROM locations)
    ) AS INTEGER) AS checks_passed
FROM (SELECT DISTINCT fetched_at AS run_at FROM forecast_payloads)
