"""Deterministic train/test splits. Each row is assigned to the same split on every run."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_N_FOLDS = 5


def is_held_out(key: str) -> Column:
    """Return whether an integer key belongs to the 20% test split."""
    return F.col(key) % _N_FOLDS == 0


def is_held_out_pair() -> Column:
    """Return whether a (user_id, isbn) pair is in the 20% test split, spreading a reader's books over both splits."""
    # Apply the modulo to the ID first to avoid 64-bit overflow in the sum.
    return (
        F.col("user_id") % _N_FOLDS + F.ascii(F.substring("isbn", -1, 1))
    ) % _N_FOLDS == 0
