"""Parallel reader for multiline CSV files that preserves line endings inside quoted fields.

Spark's reader converts CRLF inside quoted fields to LF, and reads each multiline file in a single task, because a
task that starts mid-file cannot tell whether it is inside a quoted field. This reader parses speculatively instead:

1. A single scan tracks each split under both initial quote states: outside and inside a quoted field. A line that
   opens or closes a multiline record is a state *transition* (``turns`` in column names). The scan stores text
   chunks, parsed where they may be complete records, and the split's transition count for each initial state.
2. A window over those two counts per split resolves each split's actual initial state.
3. That identifies the complete records. Only fragments of records that cross a chunk boundary are shuffled.

The files are read once, and none of their content is collected to the driver.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rowmend.functions.csv_text import (
    has_unbalanced_quotes,
    ends_in_quoted_field,
    lenient_field_value,
    parse_record,
    split_fields,
)
from rowmend.session import can_broadcast
from rowmend.sources.files import Schema, read_csv
from rowmend.sources.scratch import materialize

_SPLIT_KEYS = ["file", "split"]
# The last two columns hold the split's running transition counts for a fragment, and null for a complete record.
# Each split ends with a summary row that has a null line number and the total transition counts.
_FRAGMENT_SCHEMA = "file string, split long, line_no long, is_header boolean, text string, if_outside long, if_inside long"


def read_large_csv(
    spark: SparkSession,
    uri: str,
    schema: Schema | None = None,
    strict: bool = True,
    unparsed: str | None = None,
) -> DataFrame:
    """Read CSV with a header row and quotes escaped by doubling, as string columns or with the given ``schema``.

    Records end in LF or CRLF, and empty lines are skipped. Empty fields and values that cannot be cast become
    null. Short records are padded and long ones truncated. ``unparsed`` names an extra column that holds the
    raw text of records with a failed cast or the wrong number of fields. Invalid UTF-8 bytes are replaced
    with U+FFFD.

    Raises ``ValueError`` if a file's header does not match the expected names or, if ``strict``, on an unclosed
    quoted field or a stray quote inside an unquoted field. Otherwise such quotes are treated as data, and
    each line of an unclosed record becomes a separate record.
    """
    csv_schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or read_csv(spark, uri).schema
    )
    chunks = materialize(_scan(spark, uri, csv_schema), "csv-pieces")
    split_states = materialize(
        _resolve_split_states(chunks.filter(F.col("line_no").isNull())), "csv-starts"
    )
    quoted_splits = split_states.filter("starts_inside").select(
        *_SPLIT_KEYS, "starts_inside"
    )
    if not can_broadcast(quoted_splits):
        # Few splits start inside a field. Materializing gives Spark their actual size, so the join avoids a shuffle.
        quoted_splits = materialize(quoted_splits, "csv-starts-inside")
    resolved = chunks.join(quoted_splits, _SPLIT_KEYS, "left").withColumn(
        "turns", _boundary_count()
    )
    complete = resolved.filter(F.col("turns").isNull())
    fragments = resolved.dropna(subset=["turns", "text"])
    reassembled = materialize(
        _parse_records(
            _reassemble_records(fragments, split_states.drop("starts_inside")),
            csv_schema,
        ),
        "csv-mended",
    )

    records = complete.select("file", "is_stray", "row").union(
        reassembled.select("file", "is_stray", "row")
    )
    _validate_headers_and_quotes(
        reassembled, records if strict else None, csv_schema.names
    )
    df = records.filter(F.col("row").isNotNull()).select("row.*")
    return (
        df.toDF(*csv_schema.names, unparsed)
        if unparsed
        else df.drop("unparsed").toDF(*csv_schema.names)
    )


def _scan(spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
    line = F.make_valid_utf8("value")
    lines = spark.read.text(str(uri), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        line.alias("line"),
        (line.contains('"') & ends_in_quoted_field(line, False)).alias("opens"),
        (~line.contains('"') | ends_in_quoted_field(line, True)).alias("stays_open"),
    )
    chunks = _parse_records(
        lines.mapInArrow(_fragment_splits, _FRAGMENT_SCHEMA).withColumn(
            "is_stray", F.lit(False)
        ),
        schema,
    )
    may_be_fragment = F.coalesce("if_outside", "if_inside").isNotNull()
    return chunks.withColumn("text", F.when(may_be_fragment, F.col("text")))


def _boundary_count() -> Column:
    return F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )


def _resolve_split_states(split_summaries: DataFrame) -> DataFrame:
    """Return each split's ``starts_inside`` flag and its file's preceding and total transition counts.

    A split preserves the quote state, flips it, or resets it (ends in the same state however it starts). Its
    final state therefore follows from the last reset and the number of flips since.
    """
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("split")
    end_if_outside = F.col("if_outside") % 2
    end_if_inside = (F.col("if_inside") + 1) % 2
    with_flips = split_summaries.withColumn(
        "flips", F.count_if(end_if_outside > end_if_inside).over(running_window)
    )
    last_reset = F.last(
        F.when(end_if_outside == end_if_inside, end_if_outside + F.col("flips")), True
    ).over(running_window)
    with_end_state = with_flips.withColumn(
        "ends_inside", (F.coalesce(last_reset, F.lit(0)) + F.col("flips")) % 2 == 1
    )
    return with_end_state.withColumn(
        "starts_inside", F.lag("ends_inside", 1, False).over(running_window)
    ).select(
        *_SPLIT_KEYS,
        "starts_inside",
        (F.sum(_boundary_count()).over(running_window) - _boundary_count()).alias(
            "turns_before"
        ),
        F.sum(_boundary_count()).over(file_window).alias("all_turns"),
    )


def _reassemble_records(fragments: DataFrame, split_states: DataFrame) -> DataFrame:
    """Reassemble headers and records that cross a chunk boundary. A record's fragments share a transition count."""
    fragments = fragments.join(split_states, _SPLIT_KEYS).withColumn(
        "turns", F.col("turns_before") + F.col("turns")
    )
    is_unclosed = (F.col("turns") == F.col("all_turns")) & (F.col("all_turns") % 2 == 1)
    # An unclosed record may span the rest of the file, so its fragments stay in separate groups.
    unclosed_key = F.when(is_unclosed, F.struct("split", "line_no")).alias("apart")
    ordered_texts = F.array_sort(F.collect_list(F.struct("split", "line_no", "text")))[
        "text"
    ]
    grouped = fragments.groupBy("file", "turns", unclosed_key).agg(
        F.bool_or("is_header").alias("is_header"),
        F.array_join(ordered_texts, "\n").alias("text"),
    )
    is_stray = F.col("apart").isNotNull()
    texts = F.posexplode(
        F.when(is_stray, F.split("text", "\n")).otherwise(F.array("text"))
    ).alias("place", "text")
    records = grouped.select("file", "is_header", is_stray.alias("is_stray"), texts)
    return records.withColumn(
        "is_header", F.col("is_header") & (F.col("place") == 0)
    ).drop("place")


def _parse_records(chunks: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``text`` into a new ``row`` struct column, which is null for headers and empty lines."""
    record, fields = F.col("record"), F.col("fields")
    parsed = chunks.withColumn("record", _strip_trailing_cr(F.col("text")))
    parsed = parsed.withColumn("fields", parse_record(record, len(schema)))
    raw_values = [fields[f"value_{i}"] for i in range(len(schema))]
    values = [
        raw_value.try_cast(field.dataType)
        for raw_value, field in zip(raw_values, schema)
    ]
    is_malformed = fields["ragged"].isNotNull()
    for raw_value, value, field in zip(raw_values, values, schema):
        if field.dataType != StringType():
            is_malformed |= raw_value.isNotNull() & value.isNull()
    unparsed = F.when(is_malformed, record).alias("unparsed")
    row = F.when(~F.col("is_header") & (record != ""), F.struct(*values, unparsed))
    is_stray = F.col("is_stray") | has_unbalanced_quotes(record)
    return parsed.withColumns({"row": row, "is_stray": is_stray}).drop(
        "record", "fields"
    )


def _strip_trailing_cr(text: Column) -> Column:
    # Slice as binary to avoid counting characters.
    stripped = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast(
        "string"
    )
    return F.when(text.endswith("\r"), stripped).otherwise(text)


def _validate_headers_and_quotes(
    reassembled: DataFrame, records: DataFrame | None, names: list[str]
) -> None:
    """Raise on a header mismatch, or on a stray quote in ``records``, before any job overwrites its output."""
    header = F.transform(
        split_fields(F.lower(_strip_trailing_cr(F.col("text")))), lenient_field_value
    )
    # An unnamed column, such as a row index, matches any expected name.
    matches = F.zip_with(
        header,
        F.lit([name.lower() for name in names]),
        lambda a, b: F.coalesce(a == b, F.lit(True)),
    )
    is_mismatch = (F.size(header) != len(names)) | F.array_contains(matches, False)
    errors = reassembled.filter(F.col("is_header") & is_mismatch).select(
        "file", F.lit(f"its header differs from {names}")
    )
    if records is not None:
        errors = errors.union(
            records.filter("is_stray").select(
                "file", F.lit("its quotes do not pair up")
            )
        )
    if error := errors.agg(F.min(F.struct("*"))).first()[0]:
        raise ValueError(f"cannot read {error[0]}: {error[1]}")


def _fragment_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each split's lines into chunks, breaking wherever a record ends under either initial quote state."""
    for (file, split), split_batches in groupby(
        _slice_batches_by_split(batches),
        lambda lines: tuple(lines[key][0] for key in _SPLIT_KEYS),
    ):
        header_pending = split.as_py() == 0
        # The first split of a file always starts outside a quoted field.
        in_quotes = np.array([0, not header_pending])
        n_transitions = np.zeros(2, np.int64)
        n_lines = 0
        for lines in split_batches:
            states = _track_quote_state(lines, in_quotes)
            transitions = n_transitions[:, None] + np.cumsum(
                np.diff(states) != 0, axis=1
            )
            boundaries = np.concatenate(
                [[0], np.flatnonzero(~states[:, 1:-1].all(0)) + 1, [len(lines)]]
            )
            starts, ends = boundaries[:-1], boundaries[1:]
            texts = pc.binary_join(
                pa.ListArray.from_arrays(boundaries.astype(np.int32), lines["line"]),
                "\n",
            )
            is_header = np.zeros(len(texts), bool)
            if (
                header_pending
                and (
                    header_index := pc.index(
                        pc.is_in(texts, pa.array(["", "\r"])), False
                    ).as_py()
                )
                >= 0
            ):
                is_header[header_index], header_pending = True, False
            is_complete = (states[:, starts] == 0) & (states[:, ends] == 0) & ~is_header
            # Exclude the closing transition so that all fragments of a record have the same count.
            is_closing = states[:, starts] > states[:, starts + 1]
            counts = [
                pa.array(row, mask=mask)
                for row, mask in zip(transitions[:, starts] - is_closing, is_complete)
            ]
            yield _pieces(file, split, n_lines + starts, is_header, texts, *counts)
            in_quotes = states[:, -1]
            n_transitions = transitions[:, -1]
            n_lines = n_lines + len(lines)
        yield _pieces(
            file,
            split,
            pa.nulls(1, pa.int64()),
            [False],
            pa.nulls(1, pa.string()),
            *n_transitions[:, None],
        )


def _pieces(file: pa.Scalar, split: pa.Scalar, *columns: object) -> pa.RecordBatch:
    keys = [pa.repeat(key, len(columns[0])) for key in (file, split)]
    return pa.record_batch(
        [*keys, *columns], [field.split()[0] for field in _FRAGMENT_SCHEMA.split(",")]
    )


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice the batches at split boundaries."""
    for batch in batches:
        key_changed = pc.or_(
            *[pc.not_equal(batch[key][1:], batch[key][:-1]) for key in _SPLIT_KEYS]
        )
        boundaries = [
            0,
            *(pc.indices_nonzero(key_changed).to_numpy() + 1).tolist(),
            len(batch),
        ]
        yield from (batch[start:end] for start, end in pairwise(boundaries))


def _track_quote_state(lines: pa.RecordBatch, initial_states: np.ndarray) -> np.ndarray:
    """Return the quote state before the first line and after every line, for each initial state.

    The state is 1 inside a quoted field and 0 outside. Each line preserves, flips or resets it.
    """
    opens, stays_open = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays_open")
    )
    n_flips = np.cumsum(np.append(0, opens & ~stays_open))
    last_reset = np.maximum.accumulate(
        np.append(0, (opens == stays_open) * np.arange(1, len(lines) + 1))
    )
    return np.array(
        [
            (np.append(state, opens)[last_reset] + n_flips - n_flips[last_reset]) % 2
            for state in initial_states
        ]
    )
