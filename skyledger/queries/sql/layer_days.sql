-- Rows per layer and day.
SELECT 'bronze' AS layer, ingest_day AS day, count(*) AS row_count FROM {{bronze}} GROUP BY ingest_day
UNION ALL
SELECT 'silver', CAST(timezone('UTC', transformed_at) + INTERVAL 8 HOUR AS DATE), count(id)
FROM silver_loads LEFT JOIN weather_raw USING (ingested_at)
GROUP BY 2
UNION ALL
SELECT 'gold', day, count(*) FROM gold_keys WHERE day IS NOT NULL GROUP BY day
