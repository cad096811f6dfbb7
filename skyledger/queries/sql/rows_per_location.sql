-- Fetched rows per listed city and in total.
SELECT
    city,
    count(*) FILTER (feed = 'daily') AS payload_rows,
    count(*) FILTER (feed = 'history') AS block_rows,
    count(feed) AS total_rows
FROM (SELECT DISTINCT city FROM locations)
LEFT JOIN {{union_feeds}} USING (city)
GROUP BY ROLLUP (city)
