"""Structured Streaming versions of the warehouse jobs.

Each ``start_*`` function takes a stream and a warehouse, which stores the output and checkpoint, and returns
the running query. Without a trigger ``interval``, the query processes all available data and stops.

Where duplicates or updates can arrive arbitrarily late, state could never be evicted, so those jobs are stateless:
each micro-batch reads only the affected days of its target table and writes idempotently.
"""
