"""Batch jobs that write to the warehouse.

Each job derives its pending work from the stored tables alone, so it can recover from any failure by being
rerun.
"""
