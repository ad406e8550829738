"""Jobs that quarantine invalid rows instead of dropping them or failing."""

from functools import partial

from pyspark.sql import DataFrame

from rowmend.operators.validation import ValidationResult
from rowmend.plans.deliveries import (
    audit_files,
    filter_dataset_files,
    inspect_files,
    misfit_records,
)
from rowmend.sources.files import store_parquet, write_parquet
from rowmend.sources.scratch import materialize
from rowmend.sources.storage import join_uri
from rowmend.steps import run_steps


def write_validated(
    result: ValidationResult, root_uri: str, strict: bool = False
) -> ValidationResult:
    """Overwrite ``<root>/accepted`` and ``<root>/quarantined`` with Parquet and return the written tables.

    With ``strict``, any quarantined row raises ``ValidationError`` before anything is written.
    """
    if strict:
        result.require_clean()
    write_steps = {
        name: partial(store_parquet, df, join_uri(root_uri, name))
        for name, df in result._asdict().items()
    }
    return ValidationResult(**run_steps(result.accepted.sparkSession, write_steps))


def audit_landed_files(files_df: DataFrame, quarantine_uri: str) -> DataFrame:
    """Overwrite ``quarantine_uri`` with records that have too few or too many fields, and return a per-file audit."""
    inspected_df = materialize(
        inspect_files(filter_dataset_files(files_df)), "inspected-files"
    )
    write_parquet(misfit_records(inspected_df), quarantine_uri)
    return audit_files(inspected_df)
