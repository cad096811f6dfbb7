-- The readings of all good recorded blocks.
WITH answers AS {{named_blocks}}
SELECT * FROM {{exploded}}
