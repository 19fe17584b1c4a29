"""Generic DataFrame operators that take column names as arguments and contain no listing-specific logic.

All of them are designed for skewed data, where a single key may account for a large share of the rows.
"""
