-- One check of every day's batch.
SELECT * FROM {{quality_checks_by_day}} WHERE stage = 'city_completeness'
