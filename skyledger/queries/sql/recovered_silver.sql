-- Silver after the missing days were fetched. Fetched rows have a null id.
WITH raw AS (SELECT * FROM {{bronze}} UNION ALL BY NAME SELECT * FROM {{bronze_backdated_append}})
SELECT * FROM {{cleaned}}
