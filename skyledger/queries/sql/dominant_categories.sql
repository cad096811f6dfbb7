-- Each city day's commonest labels.
SELECT city, day, dominant_heat_category, dominant_rain_category, dominant_wind_category FROM {{gold_daily}}
