-- Each reading's flag for felt heat.
SELECT id, temperature_2m, apparent_temperature, feels_hotter FROM {{silver_transform}}
