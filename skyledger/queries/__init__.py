"""Entry points for running each report and job on an export. Each takes ``(spark, folder)`` and returns a DataFrame.

Reports read the export in place. Jobs never modify it: they copy the layers they change into a scratch warehouse
in the session's shared folder, run there, and return the rows they wrote. Use them to test a job on real data
before running it against the production warehouse.

``sql/`` contains equivalent DuckDB SQL queries, and the tests compare the two implementations.
"""

from datetime import date

from skyledger.operators.days import DayRange

# Defaults for queries that need the export date and the date range the export should cover.
EXPORT_DAY = date(2024, 3, 1)
EXPORT_SPAN = DayRange.resolve(EXPORT_DAY, start=date(2024, 1, 1))
