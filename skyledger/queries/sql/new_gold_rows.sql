-- The summaries of the days that gold lacks.
SELECT * FROM {{gold_daily}} WHERE day NOT IN {{published_days}}
