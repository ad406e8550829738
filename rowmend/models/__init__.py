"""Estimators trained on the tables.

Training uses joins and aggregations whose cost is linear in the number of ratings or trips. Per-reader and
per-book parameters stay distributed; only a fixed number of coefficients is ever collected to the driver.
"""
