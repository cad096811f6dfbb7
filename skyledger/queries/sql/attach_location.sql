-- The city of each recorded block.
SELECT DISTINCT block_id, location_idx, city FROM hourly_blocks LEFT JOIN locations USING (location_idx)
