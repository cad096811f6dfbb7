"""An hourly weather warehouse on PySpark.

Weather API responses are processed into raw readings (bronze), cleaned and labelled readings (silver) and daily
aggregates per city (gold). Every batch is audited, and missing days can be backfilled.
"""
