"""Reconstruct conversations from event logs and render them as training text with a loss mask.

An event log has the columns conv_id, turn, seq, kind, role and text. Within a turn, events apply in ``seq`` order:

``message``     opens a message with a role and initial text
``delta``       appends a streamed chunk to the open message
``edit``        replaces the text of the open message
``regenerate``  restarts the open message from the event's text; deltas may follow
``delete``      removes the open message
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_PARTS_SCHEMA = "conv_id long, part long, text string, loss_spans array<struct<start: long, end: long>>"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``begin`` + role + ``middle`` + text + ``end`` + newline.

    Control strings inside a role or text are escaped by inserting a backslash after their first character.
    Already escaped occurrences get one more backslash, so escaping is reversible. Other text is unchanged.
    """

    begin: str = "<turn>"
    middle: str = "<says>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        prefix = self.begin[:1]
        suffixes = [control[1:] for control in self._controls]
        has_reserved_prefix = all(
            control[:1] == prefix for control in self._controls
        ) and prefix not in "".join(suffixes)
        is_prefix_free = sum(
            suffix.startswith(other) for suffix in suffixes for other in suffixes
        ) == len(suffixes)
        if (
            not has_reserved_prefix
            or not is_prefix_free
            or "\\" in "".join(self._controls)
        ):
            raise ValueError(
                "control strings must start with a character of their own, differ, and hold no backslash"
            )

    @property
    def _controls(self) -> tuple[str, str, str]:
        return self.begin, self.middle, self.end

    def _inside_control(self, pattern: str) -> str:
        suffixes = "|".join(re.escape(control[1:]) for control in self._controls)
        return rf"(?<={re.escape(self.begin[0])}){pattern}(?=\\*(?:{suffixes}))"

    def escape(self, text: str) -> str:
        return (
            re.sub(self._inside_control(""), r"\\", text)
            if self.begin[0] in text
            else text
        )

    def unescape(self, text: str) -> str:
        return (
            re.sub(self._inside_control(r"\\"), "", text)
            if self.begin[0] in text
            else text
        )

    def render(
        self, messages: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) messages and return the text with the loss spans of trained roles, in code points."""
        turns, loss_spans, offset = [], [], 0
        for role, text in messages:
            header = self.begin + self.escape(role) + self.middle
            body = self.escape(text)
            if role in self.trained_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            turns.append(f"{header}{body}{self.end}\n")
            offset += len(turns[-1])
        return "".join(turns), loss_spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse the text produced by ``render`` back into (role, text) messages."""
        turns = [
            turn.removeprefix(self.begin).split(self.middle)
            for turn in rendered.split(f"{self.end}\n")[:-1]
        ]
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def turns_to_event_log(turns_df: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to one message event per row, keeping duplicates."""
    seq_col = F.lit(None).cast("long").alias("seq")
    kind_col = F.lit("message").alias("kind")
    return turns_df.select("conv_id", "turn", seq_col, kind_col, "role", "text").fillna(
        "", ["role", "text"]
    )


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Replay and render an event log, returning conv_id, part, text and loss_spans.

    Conversations are split every ``turns_per_part`` turns to spread very long ones across tasks; most
    only have part 0. Concatenating the parts in order gives the full conversation. Messages are never split.

    A null text or role is treated as empty. Null turns and sequence numbers sort last, all null conv_ids
    form one conversation, and unknown event kinds are ignored. Identical events with the same non-null
    sequence number are deduplicated, and other ties are broken by kind, role and text. A delta, edit or
    regenerate event opens a message if none is open. A conversation whose messages were all deleted has
    empty text. Extra columns are ignored, and empty input returns no rows.
    """
    key_cols = [
        F.col(name).cast("long").alias(name) for name in ("conv_id", "turn", "seq")
    ]
    log_df = events_df.select(*key_cols, "kind", "role", "text").withColumn(
        "part", F.floor(F.col("turn") / turns_per_part)
    )
    sort_cols = [
        F.col(name).asc_nulls_last()
        for name in ("conv_id", "part", "turn", "seq", "kind", "role", "text")
    ]
    sorted_df = log_df.repartition("conv_id", "part").sortWithinPartitions(*sort_cols)
    return sorted_df.mapInArrow(
        partial(_render_parts, template, _ddl_to_arrow_schema(_PARTS_SCHEMA)),
        _PARTS_SCHEMA,
    )


def digest_formatted_chats(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute content digests of rendered conversations using only their text and loss spans.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline for each turn), loss_chars,
    loss_sha256 (over the unescaped text in the loss spans) and formatted_chars. Hashing is sequential,
    so a single task streams through each conversation one part at a time.
    """
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("part").asc_nulls_last()
    )
    return sorted_df.mapInArrow(
        partial(_digest_conversations, template, _ddl_to_arrow_schema(_DIGESTS_SCHEMA)),
        _DIGESTS_SCHEMA,
    )


def replay_turn_events(events: Iterable[dict]) -> list[tuple[str, str]]:
    """Apply the ordered events of one turn and return the resulting (role, text) messages."""
    messages: list[tuple[str, list[str]]] = []
    prev_event, is_open = None, False
    for event in events:
        if event == prev_event and event["seq"] is not None:
            continue
        prev_event = event
        kind = event["kind"]
        text = event["text"] or ""
        if kind == "message" or (
            kind in ("delta", "edit", "regenerate") and not is_open
        ):
            messages.append((event["role"] or "", [text]))
            is_open = True
        elif kind == "delta":
            messages[-1][1].append(text)
        elif kind in ("edit", "regenerate"):
            messages[-1] = (messages[-1][0], [text])
        elif kind == "delete" and is_open:
            messages.pop()
            is_open = False
    return [(role, "".join(chunks)) for role, chunks in messages]


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for _, indexed_rows in groupby(
        enumerate(rows), lambda pair: pair[0] // _ROWS_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for _, row in indexed_rows], schema
        )


def _render_parts(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def render_part(events: Iterator[dict]) -> tuple:
        turns = groupby(events, itemgetter("turn"))
        return template.render(
            message
            for _, turn_events in turns
            for message in replay_turn_events(turn_events)
        )

    parts = groupby(_rows(batches), itemgetter("conv_id", "part"))
    return _to_record_batches(
        ((*key, *render_part(events)) for key, events in parts), schema
    )


def _digest_conversations(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compute_digests(parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            messages = template.parse(part["text"])
            loss_text = "".join(
                template.unescape(part["text"][span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in messages).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns = n_turns + len(messages)
            loss_chars = loss_chars + len(loss_text)
            formatted_chars += len(part["text"])
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    conversations = groupby(_rows(batches), itemgetter("conv_id"))
    return _to_record_batches(
        ((conv_id, *compute_digests(parts)) for conv_id, parts in conversations), schema
    )
