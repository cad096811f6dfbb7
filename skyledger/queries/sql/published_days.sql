-- The days that gold held when the export was taken.
SELECT DISTINCT day FROM gold_keys WHERE day IS NOT NULL
