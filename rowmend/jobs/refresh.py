"""End-to-end pipeline: land the source tables, then rebuild the cleaned tables from the raw zone."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.jobs.books import export_clean_books
from rowmend.jobs.landing import Source, build_landing_steps, get_raw_uri
from rowmend.jobs.ratings import export_clean_ratings
from rowmend.jobs.users import export_clean_users
from rowmend.operators.profiling import row_count
from rowmend.operators.shaping import union_by_name
from rowmend.sources.csv_input import Layout
from rowmend.sources.files import read_csv
from rowmend.sources.storage import join_uri
from rowmend.steps import run_steps

JOBS = ("books", "users", "ratings")
DEFAULT_JOBS = ("books", "users")


def get_transformed_uri(root_uri: str, name: str) -> str:
    """Return the URI of a cleaned table in the transformed zone."""
    return join_uri(root_uri, "transformed", name)


def refresh_dataset(
    spark: SparkSession,
    sources: Mapping[str, Source],
    root_uri: str,
    jobs: Sequence[str] = DEFAULT_JOBS,
    profile: bool = False,
    strict_quotes: bool = True,
) -> DataFrame:
    """Land ``sources`` under ``<root>/raw`` and run the cleaning ``jobs``, writing to ``<root>/transformed``.

    A failed step raises ``StepFailed``, and cleaning starts only after every table has landed. Each
    step overwrites its own directory, so the call can be retried after a failure or interruption.
    With no sources, the jobs run on previously landed data. Returns the zone, table_name,
    n_columns and n_rows of each table written by this run, computed from the stored files.
    """
    if unknown_jobs := [name for name in jobs if name not in JOBS]:
        raise ValueError(f"unknown jobs {unknown_jobs}; choose from {list(JOBS)}")
    if not sources and not jobs:
        raise ValueError("nothing to do: give sources, jobs or both")
    cleaning_steps = {
        f"clean {name}": partial(_run_cleaning_job, spark, name, root_uri, profile)
        for name in jobs
    }
    run_steps(
        spark,
        build_landing_steps(spark, sources, root_uri, strict_quotes),
        cleaning_steps,
    )

    outputs = [("raw", name) for name in sources] + [
        ("transformed", name) for name in jobs
    ]
    stats_steps = {
        f"measure {zone} {name}": partial(_get_table_stats, spark, root_uri, zone, name)
        for zone, name in outputs
    }
    return union_by_name(run_steps(spark, stats_steps).values())


def _run_cleaning_job(
    spark: SparkSession, name: str, root_uri: str, profile: bool
) -> None:
    source_uri = get_raw_uri(root_uri, name)
    target_uri = get_transformed_uri(root_uri, name)
    if name == "books":
        export_clean_books(
            spark, source_uri, target_uri, profile=profile, layout=Layout.LANDED
        )
    elif name == "users":
        export_clean_users(
            spark, source_uri, target_uri, profile=profile, layout=Layout.LANDED
        )
    else:
        export_clean_ratings(
            spark,
            source_uri,
            target_uri,
            join_uri(root_uri, "quarantine", name),
            Layout.LANDED,
        )


def _get_table_stats(
    spark: SparkSession, root_uri: str, zone: str, name: str
) -> DataFrame:
    df = read_csv(spark, join_uri(root_uri, zone, name))
    return row_count(df).select(
        F.lit(zone).alias("zone"),
        F.lit(name).alias("table_name"),
        F.lit(len(df.columns)).alias("n_columns"),
        "n_rows",
    )
