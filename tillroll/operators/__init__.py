"""Operators: functions from DataFrames to DataFrames.

Most take the staged receipt documents (one nested row per delivered
document, repeats kept) and return a flat table.
"""
