"""Dataset-specific transformations, written as functions from DataFrames to DataFrames.

Plans do not read inputs or write outputs. Plans that join on a potentially skewed key scan it once to
detect hot keys, and plans that iterate or reuse a DataFrame materialize it in the session's shared
scratch directory.
"""
