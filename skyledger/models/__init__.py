"""Weather models, trained and applied on Spark.

Predictive models take a ``cutoff`` date: they train on earlier data and return predictions for the remaining rows,
alongside the actual outcome where available.
"""
