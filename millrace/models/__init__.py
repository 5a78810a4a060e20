"""Machine learning jobs.

Each job trains on historical data, is evaluated on later rows, and publishes its model, results and metrics
together. Training rows are first aggregated into weighted distinct feature combinations, so the solvers
iterate over a table that barely grows with the source data.
"""
