"""Salted joins for skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A lookup
table that was just aggregated on the join key does not, so hot keys are salted explicitly.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from rowmend.operators.shaping import column
from rowmend.operators.sketches import frequent_values
from rowmend.session import can_broadcast, get_shuffle_partitions

_MIN_HOT_SHARE = 0.0001
_SPLITS_PER_TASK = 8
_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class HotKeys:
    """Detects keys with enough rows to fill half a shuffle partition on their own. Null counts as a key.

    Hot keys only affect how a join is partitioned, so they can be computed from a table that is cheaper
    to scan than the one being joined. The key columns are scanned once, on first use.
    """

    def __init__(self, df: DataFrame, *keys: str) -> None:
        self._df, self._keys = df, keys

    @cached_property
    def by_salts(self) -> dict[int, list[int]]:
        """Hashes of the hot keys (at most 20,000), grouped by the number of salts each key needs.

        The salt count scales with the key's share of rows, so all hot keys together get a few dozen salts
        per task. It is rounded up to a power of four, so each row is checked against only a few sets.
        """
        n_partitions = get_shuffle_partitions(self._df.sparkSession)
        min_share = max(0.5 / n_partitions, _MIN_HOT_SHARE)
        hashed_keys = self._df.select(F.xxhash64(*self._keys).alias("key"))
        hashes_by_salt_count = defaultdict(list)
        for key, n_rows, n_total in sorted(
            frequent_values(hashed_keys, "key", min_share).collect()
        ):
            hashes_by_salt_count[
                4
                ** math.ceil(
                    math.log(_SPLITS_PER_TASK * n_partitions * n_rows / n_total, 4)
                )
            ].append(key)
        return dict(hashes_by_salt_count)

    def split(self) -> tuple[DataFrame, DataFrame]:
        """Return (non-hot rows, hot rows). If there are no hot keys, the second DataFrame requires no scan."""
        is_hot = F.xxhash64(*self._keys).isin(
            [key for hashes in self.by_salts.values() for key in hashes]
        )
        return self._df.filter(~is_hot), self._df.filter(is_hot)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``facts.join(lookup, keys, how)``, salting hot keys to spread their rows over many tasks.

    Salting is skipped if ``lookup`` is within Spark's broadcast threshold, since ``facts`` is then not
    shuffled. Otherwise, only the lookup rows with hot keys are replicated. By default, ``hot`` is
    computed from ``facts``.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(f"a salted join is one of {_SALTABLE_JOIN_TYPES}, not {how!r}")
    if [dict(facts.dtypes)[key] for key in keys] != [
        dict(lookup.dtypes)[key] for key in keys
    ]:
        raise ValueError(
            f"the keys {list(keys)} must have the same types on both sides"
        )
    hashes_by_salt_count = (
        {} if can_broadcast(lookup) else (hot or HotKeys(facts, *keys)).by_salts
    )
    if not hashes_by_salt_count:
        return facts.join(lookup, list(keys), how)

    n_salts = F.coalesce(
        *[
            F.when(F.xxhash64(*keys).isin(hashes), n)
            for n, hashes in hashes_by_salt_count.items()
        ],
        F.lit(1),
    )
    # The salt must be deterministic across task retries. That rules out random numbers, and floats,
    # which may depend on summation order. The partition ID spreads out duplicate rows.
    deterministic_columns = [
        column(field.name)
        for field in facts.schema
        if isinstance(field.dataType, (StringType, IntegralType))
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *deterministic_columns), n_salts)
    salted_facts = facts.withColumn("_salt", F.when(n_salts > 1, salt).otherwise(0))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
