-- Each reading's rain label.
SELECT id, precipitation, rain_category FROM {{silver_transform}}
