"""Jobs that clean and export the users table."""

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from rowmend.jobs.result import JobResult, finalize_job
from rowmend.operators.shaping import preview
from rowmend.plans.users import clean_users, rename_users
from rowmend.sources.csv_input import CORRUPT_RECORD_COLUMN, Layout, read_typed_columns
from rowmend.sources.files import write_csv
from rowmend.sources.storage import join_uri, require_disjoint_paths
from rowmend.sources.tables import USERS


def export_clean_users(
    spark: SparkSession,
    input_uri: str,
    output_uri: str,
    strict: bool = False,
    profile: bool = True,
    layout: Layout = Layout.ANY,
    quarantine_uri: str | None = None,
) -> JobResult:
    """Read the users CSV, split the location and overwrite ``output_uri`` with fully quoted CSV.

    The null percentage of each input column, rounded down, is computed during the write. With
    ``profile``, the report also includes preview rows from before and after cleaning. Values that
    cannot be parsed as their declared type become null. Those records, and any with too few or too many
    fields, are counted as ``n_unparsed``, and their raw text is written to ``quarantine_uri``. This defaults
    to the output's ``_unparsed`` subdirectory, which is skipped when the export is read. With ``strict``,
    malformed records fail the job before anything is written.
    By default, even a single large file is split across tasks; ``layout`` can select a cheaper reader.
    """
    require_disjoint_paths(
        spark, input_uri, output_uri, *filter(None, [quarantine_uri])
    )
    input_df = rename_users(
        read_typed_columns(spark, input_uri, USERS.csv_schema, layout)
    )
    raw_df = input_df.drop(CORRUPT_RECORD_COLUMN)
    malformed_df = input_df.filter(F.col(CORRUPT_RECORD_COLUMN).isNotNull())
    if strict and (malformed_row := malformed_df.first()):
        raise ValueError(f"malformed record: {malformed_row[CORRUPT_RECORD_COLUMN]!r}")
    counts_obs = Observation()
    null_counts = [
        F.count_if(F.col(name).isNull()).alias(name) for name in raw_df.columns
    ]
    observed_df = input_df.observe(
        counts_obs,
        F.count("*").alias("n_rows"),
        F.count(CORRUPT_RECORD_COLUMN).alias("n_unparsed"),
        *null_counts,
    )
    write_csv(
        clean_users(observed_df.drop(CORRUPT_RECORD_COLUMN), strict),
        output_uri,
        quote_all=True,
    )
    if counts_obs.get["n_unparsed"] or quarantine_uri:
        write_csv(
            malformed_df,
            quarantine_uri or join_uri(output_uri, "_unparsed"),
            quote_all=True,
            trim=False,
        )

    clean_df = clean_users(raw_df, strict)
    n_rows = counts_obs.get["n_rows"]
    report = {
        "input_schema": dict(raw_df.dtypes),
        "output_schema": dict(clean_df.dtypes),
        "n_rows": n_rows,
        "n_unparsed": counts_obs.get["n_unparsed"],
        "missing_percent": {
            name: 100 * counts_obs.get[name] // n_rows if n_rows else None
            for name in raw_df.columns
        },
    }
    if profile:
        report |= {
            "preview_before": preview(raw_df),
            "preview_after": preview(clean_df, 20),
        }
    return finalize_job("users", clean_df, report)
