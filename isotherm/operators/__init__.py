"""Transformations from DataFrames to DataFrames. They know nothing of where data is kept.

Some run a small job when they are called, to measure keys or the side of a join before planning.
"""
