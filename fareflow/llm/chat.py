"""Reconstruct conversations from an event log and format them for training.

Each event has a ``conv_id``; a ``turn`` and ``message_id``, which identify and order the messages;
a ``seq``, its sequence number within the conversation; and a ``role``, ``text`` and ``action``:

- ``message`` sets a message's text, and ``delta`` appends a streamed chunk to it.
- ``edit`` and ``regenerate`` replace the text. As in a chat UI, they also rewind the conversation:
  earlier events in later turns are discarded, because they responded to the old text.
- ``delete`` removes a message.

The log is shuffled once, sorted, and replayed as a stream. It is partitioned by conversation and
block of turns to limit skew, so a very long conversation is split across many tasks and rows.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from fareflow.llm.chat_template import ChatTemplate, Turn, unescape
from fareflow.llm.documents import CHUNK_BYTES, text_or_empty

REWIND_ACTIONS = ("edit", "regenerate")
ACTIONS = ("message", "delta", "delete", *REWIND_ACTIONS)

_FIRST, _LAST = -(2**63), 2**63 - 1
_ROW_BATCH_SIZE = 512
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


class Event(NamedTuple):
    """An event log row. The field order defines the sort order."""

    conv_id: object
    block: int
    turn: int | None
    message_id: object
    seq: int
    action: str
    role: str | None
    text: str


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert each row of ``conv_id``, ``turn``, ``role`` and ``text`` to a ``message`` event.

    All rows in a turn are kept, including duplicates, and are ordered by a hash of role and text.
    """
    content_hash = xxhash64("role", "text")
    row_id = monotonically_increasing_id()
    message_id = struct(content_hash.alias("content"), row_id.alias("row")).alias(
        "message_id"
    )
    messages = turns.select("conv_id", "turn", message_id, "role", "text")
    return messages.withColumns({"seq": lit(0), "action": lit("message")})


def replay_events(events: Iterable[Event]) -> Iterator[Turn]:
    """Yield one conversation's final messages. Events must be sorted by message and ``seq``."""
    last_rewind_seq = _FIRST
    for turn, turn_events in groupby(events, attrgetter("turn")):
        cutoff_seq = last_rewind_seq
        for _, message_events in groupby(turn_events, attrgetter("message_id")):
            role, parts = "", []
            for event, _ in groupby(message_events):
                role = event.role or role
                if event.seq < cutoff_seq:
                    continue
                if event.action in REWIND_ACTIONS:
                    last_rewind_seq = max(last_rewind_seq, event.seq)
                if event.action != "delta":
                    parts.clear()
                if event.action != "delete":
                    parts.append(event.text)
            if parts and turn is not None:
                yield role, "".join(parts)


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    block_turns: int = 1024,
    piece_chars: int = 2**22,
) -> DataFrame:
    """Replay the event log and render each conversation with a chat template.

    Returns ``conv_id``, ``block``, ``piece``, ``n_turns``, ``text`` and ``loss_spans``. Each
    conversation produces one row, unless its turn numbers cross a multiple of ``block_turns`` or
    its text exceeds ``piece_chars``. In that case it is split at turn boundaries and can be
    reassembled by ordering on ``block`` and ``piece``. Spans are code point offsets within the row.

    A null text or role is treated as empty, a null action defaults to ``message``, and unknown
    actions are skipped. Null turns sort last, null ``seq`` values sort first, and null ids are
    grouped together. Events are deduplicated, and ties on ``seq`` are broken by action, role and
    text. Other columns are ignored. Conversations with no remaining messages produce no rows.
    """
    turn = coalesce(col("turn").cast("long"), lit(_LAST))
    event_log = events.select(
        "conv_id",
        call_function("div", turn, lit(block_turns)).alias("block"),
        turn.alias("turn"),
        "message_id",
        coalesce(col("seq").cast("long"), lit(_FIRST)).alias("seq"),
        coalesce("action", lit("message")).alias("action"),
        col("role").cast("string"),
        text_or_empty().alias("text"),
    ).where(col("action").isin(*ACTIONS))
    event_log = event_log.unionByName(
        _propagate_rewinds(event_log), allowMissingColumns=True
    )

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block_key, block_events in groupby(
            map(Event._make, rows), itemgetter(0, 1)
        ):
            for piece, turns in enumerate(
                _batch_rows_by_size(replay_events(block_events), piece_chars)
            ):
                yield *block_key, piece, len(turns), *template.render(turns)

    counter_fields = {"block": pa.int64(), "piece": pa.int32(), "n_turns": pa.int64()}
    sorted_df = event_log.repartition("conv_id", "block").sortWithinPartitions(
        *Event._fields
    )
    return _map_rows(
        sorted_df,
        render_partition,
        {**counter_fields, "text": pa.string(), "loss_spans": _SPANS_TYPE},
    )


def _propagate_rewinds(event_log: DataFrame) -> DataFrame:
    """Create a synthetic edit event for each block that follows a rewind in an earlier block.

    The event has no turn, so it sorts first within its block.
    """
    last_rewind_seq = F.max(
        when(col("action").isin(*REWIND_ACTIONS), col("seq"))
    ).alias("seq")
    window = Window.partitionBy("conv_id").orderBy("block")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = event_log.groupBy("conv_id", "block").agg(last_rewind_seq)
    rewinds = blocks.withColumns(
        {"seq": F.max("seq").over(window), "action": lit("edit")}
    )
    return rewinds.where(col("seq").isNotNull())


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted rows and compute per-conversation checksums to compare with the source.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask, and
    ``formatted_chars`` is the total formatted length. SHA-256 must be computed sequentially, so
    each conversation is streamed through a single task, one row at a time.
    """

    def audit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            turns_hash = sha256()
            loss_hash = sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for _, text, spans in conv_rows:
                turns = template.parse(text)
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]]) for span in spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    fields = {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "piece"
    )
    return _map_rows(
        sorted_df.select("conv_id", "text", "loss_spans"), audit_partition, fields
    )


def _batch_rows_by_size(
    rows: Iterable[tuple], target_chars: int
) -> Iterator[list[tuple]]:
    """Batch consecutive rows, flushing once a batch's strings reach about ``target_chars``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) + 1 for value in row if isinstance(value, str))
        if size >= target_chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _map_rows(df: DataFrame, func, fields: dict[str, pa.DataType]) -> DataFrame:
    """Apply ``func`` to each partition's row tuples. It must yield ``conv_id`` and ``fields``."""
    schema = pa.schema(
        {"conv_id": to_arrow_type(df.schema["conv_id"].dataType), **fields}
    )

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                yield from zip(
                    *batch.slice(start, _ROW_BATCH_SIZE).to_pydict().values()
                )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows_by_size(func(iter_rows(batches)), CHUNK_BYTES):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
