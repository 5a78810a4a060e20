"""Batch jobs that compose operators over the source tables.

Each job is a function of `(spark, source)` that returns a DataFrame, and takes `settings` if it depends on
business rules. Jobs that persist a table also take `output`, the folder to publish it to; if omitted, they use
the cluster's scratch space.
"""
