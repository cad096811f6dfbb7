-- The five checks of every day's batch, without their messages.
SELECT * EXCLUDE (details) FROM {{quality_checks_by_day}}
