"""Row-level validation that splits a DataFrame into accepted and quarantined rows."""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.text import concat_matching_names


class ValidationError(ValueError):
    """Raised when rows fail validation in strict mode."""


class ValidationResult(NamedTuple):
    """The input split into accepted and quarantined rows. Quarantined rows have an extra ``reasons`` column."""

    accepted: DataFrame
    quarantined: DataFrame

    def require_clean(self) -> None:
        """Raise ``ValidationError`` with an example row if any rows are quarantined."""
        if examples := self.quarantined.take(1):
            raise ValidationError(
                f"rows failed validation, for example {examples[0].asDict()}"
            )


def validate(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> ValidationResult:
    """Quarantine rows that match any named failure condition. A condition that evaluates to null passes."""
    is_invalid = F.coalesce(
        reduce(operator.or_, failure_conditions.values()), F.lit(False)
    )
    return ValidationResult(
        df.filter(~is_invalid),
        df.filter(is_invalid).withColumn(
            "reasons", concat_matching_names(failure_conditions)
        ),
    )
