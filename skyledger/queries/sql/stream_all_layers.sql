-- Gold once every good payload has gone through all layers of an empty warehouse.
WITH raw AS (SELECT *, NULL AS id FROM {{payload_readings}}),
silver AS {{cleaned}}
SELECT * FROM {{summarised}} WHERE day IN {{full_days}}
