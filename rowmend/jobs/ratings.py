"""Jobs that clean and export the ratings table."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowmend.jobs.result import JobResult, finalize_job
from rowmend.operators.graphs import bipartite_core
from rowmend.plans import ratings
from rowmend.sources.csv_input import Layout, read_typed_columns
from rowmend.sources.files import read_csv, store_parquet, write_csv
from rowmend.sources.scratch import materialize
from rowmend.sources.storage import require_disjoint_paths
from rowmend.sources.tables import RATINGS
from rowmend.steps import run_steps

_CLEAN_SCHEMA = "user_id bigint, isbn string, rating int, n_rows bigint"


def export_clean_ratings(
    spark: SparkSession,
    input_uri: str,
    output_uri: str,
    quarantine_uri: str,
    layout: Layout = Layout.ANY,
) -> JobResult:
    """Read the ratings CSV and overwrite ``output_uri`` with one valid rating per user and book.

    Rejected rows are written to ``quarantine_uri`` with their rejection reasons. If a value cannot be parsed
    as its declared type, the ``unparsed`` column holds the raw record. Both outputs are fully quoted CSV.
    """
    require_disjoint_paths(spark, input_uri, output_uri, quarantine_uri)
    raw_df = ratings.rename_ratings(
        read_typed_columns(spark, input_uri, RATINGS.csv_schema, layout)
    )
    accepted_df, quarantined_df = ratings.validate_ratings(raw_df)

    rejected_obs = Observation()
    clean_obs = Observation()
    quarantined_df = quarantined_df.observe(rejected_obs, F.count("*").alias("n"))
    clean_df = ratings.clean_ratings(accepted_df).observe(
        clean_obs, F.count("*").alias("n"), F.sum("n_rows").alias("rows")
    )
    write_steps = {
        "quarantine ratings": lambda: write_csv(
            quarantined_df, quarantine_uri, quote_all=True, trim=False
        ),
        "export ratings": lambda: write_csv(clean_df, output_uri, quote_all=True),
    }
    run_steps(spark, write_steps)
    report = {
        "n_accepted": clean_obs.get["rows"] or 0,
        "n_rejected": rejected_obs.get["n"],
        "n_exported": clean_obs.get["n"],
    }
    return finalize_job(
        "ratings", read_csv(spark, output_uri, _CLEAN_SCHEMA, multiline=False), report
    )


def export_k_core(raw_df: DataFrame, output_uri: str, min_degree: int = 5) -> DataFrame:
    """Overwrite ``output_uri`` with the k-core of the user-book graph as Parquet.

    In the k-core, every user has at least ``min_degree`` books and every book at least ``min_degree`` users.
    Returns each remaining book with its user counts before and after filtering.
    """
    pairs_df = materialize(ratings.reader_book_pairs(raw_df, lowest=0), "pairs")
    core_df = store_parquet(
        bipartite_core(pairs_df, "user_id", "isbn", min_degree), output_uri
    )
    return ratings.count_core_readers(core_df, pairs_df)
