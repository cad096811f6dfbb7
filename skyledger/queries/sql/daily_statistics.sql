-- Each city day's means, extremes and totals.
SELECT city, day, COLUMNS('^(avg|min|max|total)_') FROM {{gold_daily}}
