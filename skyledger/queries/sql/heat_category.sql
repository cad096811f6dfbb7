-- Each reading's heat label.
SELECT id, temperature_2m, heat_category FROM {{silver_transform}}
