-- Each city's weather on each day.
WITH silver AS {{silver_transform}}
SELECT * FROM {{summarised}}
