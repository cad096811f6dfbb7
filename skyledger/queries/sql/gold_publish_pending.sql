-- The summaries of the days that are ready to be published, without the stamp of the run.
WITH silver AS {{pending_silver_rows}}
SELECT * FROM {{summarised}}
