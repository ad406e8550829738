"""General-purpose DataFrame operators.

All operators are designed for skewed data, where one key may account for a large share of the rows.
Groups are either pre-aggregated before the shuffle or split across tasks. No rows are dropped to reduce skew.
"""
