"""Packing tokenized documents into training sequences, by bounded-space online best fit (Csirik and Johnson, 2001).

Each task keeps a fixed number of windows open. A document goes into the fullest window that has room for it. If none
has, the fullest window is emitted and a new one takes its place. The windows that are still open when the tasks end
are merged in a second step, and only those are shuffled.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from operator import attrgetter
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from pricetrail.llm.batches import limit_arrow_batches, text_slices, encode_utf8
from pricetrail.llm.tokenizing import TextEncoder
from pricetrail.sources.workspace import materialize_with_metrics

# How many leftover tokens one task of the merge takes.
TOKENS_PER_MERGE = 1 << 21

_ID_BYTES = 4
_ENCODE_BATCH_BYTES = 3 << 20
_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class PackingPolicy:
    """The sequence length, the number of open windows per task, and the most padding that a window may leave with.

    A window with more room than ``max_padding`` is filled up with the start of the document that displaces it.
    """

    sequence_length: int = 2048
    open_windows: int = 128
    max_padding: int = 8

    def __post_init__(self):
        if self.sequence_length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "sequence_length and open_windows must be positive, and max_padding not negative"
            )


class Piece(NamedTuple):
    """A stretch of a document's ids, of which ``start`` come before it."""

    id: Any
    start: int
    doc_tokens: int
    token_ids: bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        return self._replace(
            start=self.start + start,
            token_ids=self.token_ids[start * _ID_BYTES : stop * _ID_BYTES],
        )


class Window(NamedTuple):
    """A sequence in the making. It is ``leftover`` if the input ended while it was open."""

    room: int
    pieces: list[Piece]
    leftover: bool = False


def pack_best_fit(pieces: Iterable[Piece], policy: PackingPolicy) -> Iterator[Window]:
    """Pack pieces of at most the sequence length as they arrive, holding no more than the open windows."""
    windows, room = [], attrgetter("room")
    for piece in pieces:
        tightest = bisect_left(windows, piece.length, key=room)
        if tightest < len(windows):
            window = windows.pop(tightest)
        else:
            window = Window(policy.sequence_length, [])
            if (
                len(windows) == policy.open_windows
                and piece.length < policy.sequence_length
            ):
                fullest = windows.pop(0)
                if fullest.room > policy.max_padding:
                    head = piece.part(0, fullest.room)
                    piece = piece.part(fullest.room, piece.length)
                    fullest = Window(0, [*fullest.pieces, head])
                yield fullest
        window.pieces.append(piece)
        window = window._replace(room=window.room - piece.length)
        if window.room:
            insort(windows, window, key=room)
        else:
            yield window
    yield from (
        window._replace(leftover=window.room > policy.max_padding) for window in windows
    )


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int, length: int
) -> Iterator[Piece]:
    """Each document's ids with the end marker, cut only where they exceed a whole sequence."""
    end = end_id.to_bytes(_ID_BYTES, "little")
    for batch in batches:
        encoded = (
            ids.values
            for texts in text_slices(batch["text"], _ENCODE_BATCH_BYTES)
            for ids in encoder.encode(texts)
        )
        for doc_id, ids in zip(batch["id"].to_pylist(), encoded, strict=True):
            whole = Piece(
                doc_id, 0, len(ids) + 1, np.asarray(ids, "<u4").tobytes() + end
            )
            yield from (
                whole.part(start, start + length)
                for start in range(0, whole.length, length)
            )


def _windows_to_batches(
    windows: Iterable[Window], step: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """The windows' pieces as rows. Sequence ids start from a base that is unique to the task and the step."""
    rows, tokens = [], 0
    for sequence_id, window in enumerate(
        windows, (2 * TaskContext.get().partitionId() + step) << 32
    ):
        offset = 0
        for piece in window.pieces:
            rows.append((*piece, piece.length, sequence_id, offset, window.leftover))
            offset += piece.length
        if (tokens := tokens + offset) >= _TOKENS_PER_BATCH:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
            rows, tokens = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    policy: PackingPolicy | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document, such that each of its token ids, and ``end_id`` after them, is in one piece.

    Columns: the document's id, ``start`` and ``length`` of the piece among the document's ``doc_tokens``,
    ``sequence_id``, the piece's ``offset`` there, and ``token_ids`` as little-endian unsigned 32-bit integers.
    Offsets have no gaps. Only the last sequence of each merging task can have more than the policy's padding.

    A null or empty text is just ``end_id``, and a long one spans many sequences. Every row is packed, also if it is
    repeated or its id is null. Of equally full windows the one filled first is chosen. Other columns are ignored.

    The packing depends on the order in which rows arrive, so it is stored before anything builds on it. A lost
    executor can then never mix sequences of two attempts.
    """
    limit_arrow_batches(documents.sparkSession)
    policy, context = policy or PackingPolicy(), documents.sparkSession.sparkContext
    vocabulary = context.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    texts = documents.select(
        documents[id_column].alias("id"),
        encode_utf8(documents[text_column]).alias("text"),
    )
    types = {
        "id": to_arrow_type(texts.schema["id"].dataType),
        "token_ids": pa.binary(),
        "leftover": pa.bool_(),
    }
    names = [*Piece._fields, "length", "sequence_id", "offset", "leftover"]
    schema = pa.schema([(name, types.get(name, pa.int64())) for name in names])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps its copy of a broadcast from task to task, and so the words that it has encoded.
        held = vocabulary.value
        if "encoder" not in held:
            held["encoder"] = TextEncoder(held["definition"])
        pieces = _tokenize_into_pieces(
            batches, held["encoder"], end_id, policy.sequence_length
        )
        yield from _windows_to_batches(pack_best_fit(pieces, policy), 0, schema)
        pa.default_memory_pool().release_unused()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            Piece(**row)
            for batch in batches
            for row in batch.select(Piece._fields).to_pylist()
        )
        return _windows_to_batches(
            pack_best_fit(pieces, replace(policy, open_windows=1)), 1, schema
        )

    packed, measured = materialize_with_metrics(
        texts.mapInArrow(pack, from_arrow_schema(schema)),
        leftover=F.sum(when(col("leftover"), col("length"))),
    )
    tasks = math.ceil((measured.leftover or 1) / TOKENS_PER_MERGE)
    leftovers = packed.where("leftover").repartition(tasks, "sequence_id")
    merged = leftovers.sortWithinPartitions("sequence_id", "offset").mapInArrow(
        merge, packed.schema
    )
    pieces = packed.where("NOT leftover").union(merged)
    return pieces.select(
        col("id").alias(id_column),
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Per ``sequence_id`` of :func:`pack_documents`: its ``token_ids``, and ``piece_lengths`` for the attention mask.

    A sequence is filled up to ``sequence_length`` with ``pad_id``, unless its length is a power of two.
    """
    ordered = sort_array(collect_list(struct("offset", "length", "token_ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        ordered, F.sum("length").alias("tokens")
    )
    padding = (
        when(bit_count("tokens") == 1, 0)
        .otherwise(sequence_length - col("tokens"))
        .cast("int")
    )
    filler = unhex(repeat(lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), padding))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda so_far, more: concat(so_far, more)
    )
    return sequences.select(
        "sequence_id",
        concat(token_ids, filler).alias("token_ids"),
        col("pieces.length").alias("piece_lengths"),
    )
