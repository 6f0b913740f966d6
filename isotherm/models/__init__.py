"""Statistical models of station time series: trends, change points, clusters, forecasts, patterns.

Spark reduces the data to aggregates whose size depends on the calendar or on the number of columns,
never on the row count. Only these aggregates are used for in-memory fitting.
"""
