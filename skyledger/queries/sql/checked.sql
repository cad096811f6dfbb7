-- The five checks of each ingest day of `batches`, which the enclosing statement defines.
WITH counts AS (
    SELECT
        ingest_day,
        count(*) AS rows_checked,
        24 * (SELECT count(*) FROM locations) AS expected,
        list_filter([
            '''city'': ' || nullif(count(*) - count(city), 0),
            '''date'': ' || nullif(count(*) - count(date), 0),
            '''temperature_2m'': ' || nullif(count(*) - count(temperature_2m), 0),
            '''precipitation'': ' || nullif(count(*) - count(precipitation), 0),
            '''wind_speed_10m'': ' || nullif(count(*) - count(wind_speed_10m), 0),
            '''weather_code'': ' || nullif(count(*) - count(weather_code), 0)
        ], lambda entry: entry IS NOT NULL) AS with_nulls,
        count(*) FILTER (temperature_2m < -50 OR temperature_2m > 60) AS impossible,
        count(*) - count(DISTINCT row(city, date)) AS surplus
    FROM batches
    GROUP BY ingest_day
),
absent AS (
    SELECT ingest_day, count(*) AS absentees, string_agg('''' || city || '''', ', ' ORDER BY city) AS names
    FROM (SELECT ingest_day, city FROM counts, locations EXCEPT SELECT ingest_day, city FROM batches)
    GROUP BY ingest_day
)
SELECT
    ingest_day,
    stage,
    CASE WHEN issues = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
    rows_checked,
    issues AS issues_found,
    CASE WHEN issues = 0 THEN coalesce(passing, message) ELSE message END AS details
FROM counts
LEFT JOIN absent USING (ingest_day),
LATERAL (VALUES
    ('row_count', CAST(rows_checked <> expected AS BIGINT), NULL,
        'Expected ' || expected || ' rows, got ' || rows_checked),
    ('null_check', len(with_nulls), 'No nulls found',
        'Nulls found: {' || array_to_string(with_nulls, ', ') || '}'),
    ('temperature_range', impossible, 'All temperatures in range', impossible || ' rows outside -50 to 60°C'),
    ('city_completeness', coalesce(absentees, 0), 'All cities present', 'Missing cities: {' || names || '}'),
    ('duplicate_check', surplus, 'No duplicates found', surplus || ' duplicate rows found')
) AS checks(stage, issues, passing, message)
