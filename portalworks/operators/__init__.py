"""Dataset-agnostic table operators that take and return DataFrames.

Every operator is designed for skewed data, where a single key may account for a third of all rows.
"""
