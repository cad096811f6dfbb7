"""DataFrame-to-DataFrame transformations. Table writes are handled by ``plans`` and ``streaming``.

Operators assume heavy skew: one city, batch or duplicated reading may account for a third of all rows. Windows
partitioned by city only run on data already reduced to one row per hour or day, so partition size is bounded by
the date range. Broadcast hints are used only for sets of days: the city list grows with the data, so it is left
to Spark to broadcast while it is small enough.
"""
