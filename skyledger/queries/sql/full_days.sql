-- The days of `silver`, which the enclosing statement defines, that have enough rows to be published.
SELECT day FROM silver WHERE day IS NOT NULL GROUP BY day HAVING count(*) >= 16 * (SELECT count(*) FROM locations)
