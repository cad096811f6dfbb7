-- Each city day's counts of readings.
SELECT city, day, extreme_weather_hours, feels_hotter_hours, hours_of_data FROM {{gold_daily}}
