"""Packing of tokenised documents into training sequences by vector best fit.

Every sequence has several capacities: tokens, pieces of documents, and the
cost of attention, which grows with the square of a piece's length.  Pieces go
in order of size to the open sequence that they fit best under all capacities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.batches import batch, by_bytes
from adspark.llm.tokens import encoder
from adspark.session import materialize

# Pieces that one task packs.  Each task may leave one sequence half empty, of several thousand.
PIECES_PER_TASK = 20_000
# Training time is cut into ranges of at most about so many pieces and tokens, and into LEAST_RANGES at least: repeats
# of a document lie two ninths of the training apart or more, so they never meet in a range.
TOKENS_PER_RANGE = 10_000_000
LEAST_RANGES = 8
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence, and how much each counts when sequences are compared.

    All three count alike by default, so a piece goes where tokens, pieces and
    attention are used up most evenly.  The limits on pieces and attention are
    what 4096 tokens can need at most; smaller ones can take more sequences.
    """

    tokens: int = 4096
    pieces: int = 4096
    attention: int = 4096 ** 2
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    score: str = "norm"


def tokenize(docs: DataFrame, tokenizer: str, longest: int, end_id: int = 1, with_ids: bool = False,
             time: str | None = None) -> DataFrame:
    """Cut each document's ids, followed by `end_id`, into pieces of at most `longest`.

    Returns doc_id, piece, start, length and ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers), with `with_ids` the ids, and the
    document's column `time` if one is named.  Null and empty texts give one
    piece that holds `end_id` alone.
    """
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids
    fields += [(time, pa.float64())] if time else []
    schema = pa.schema(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        for part in by_bytes(batches, "text", SLICE_BYTES):
            rows = []
            times = part.column(time).to_pylist() if time else [None] * part.num_rows
            for doc_id, text, at_time in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), times):
                ids = encode(text or b"") + end
                for n, at in enumerate(range(0, len(ids), 4 * longest)):
                    one = ids[at:at + 4 * longest]
                    rows.append((doc_id, n, at // 4, len(one) // 4, zlib.crc32(one))
                                + ((np.frombuffer(one, "<i4"),) if with_ids else ())
                                + ((at_time,) if time else ()))
            yield batch(schema, *map(list, zip(*rows)))

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"),
                         *([F.col(time).cast("double")] if time else []))
    more = (", ids array<int>" if with_ids else "") + (f", `{time}` double" if time else "")
    return source.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + more)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; `lengths` in descending order give the fullest sequences.

    Among the sequences with room in every capacity, `norm` takes the one with
    the smallest weighted norm of what would be left over, `dot` the one whose
    free room has the largest weighted dot product with the piece's needs.
    """
    limits = np.array([capacity.tokens, capacity.pieces, capacity.attention], float)
    weights = np.array(capacity.weights)
    needs = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / limits
    if (needs > 1).any():
        raise ValueError("a piece is larger than an empty sequence")
    room = np.empty((1024, 3))
    number = np.empty(1024, np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    filled: list[int] = []
    n, smallest = 0, needs.min(axis=0) if len(needs) else 0
    for k, need in enumerate(needs):
        left = room[:n] - need
        fits = np.flatnonzero(left.min(axis=1) >= -1e-9) if n else ()
        if len(fits):
            if capacity.score == "dot":
                at = fits[np.argmax(room[fits] @ (weights * need))]
            else:
                at = fits[np.argmin(left[fits] ** 2 @ weights)]
        else:
            if n == len(room):
                room, number = np.concatenate([room, room]), np.concatenate([number, number])
            at, n = n, n + 1
            room[at], number[at] = 1, len(filled)
            filled.append(0)
        s = int(number[at])
        sequence[k], offset[k] = s, filled[s]
        filled[s] += int(lengths[k])
        room[at] -= need
        if (room[at] < smallest - 1e-9).any():
            # Nothing fits here any more: the last open sequence takes its place.
            n -= 1
            room[at], number[at] = room[n], number[n]
    return sequence, offset


def _filled(rows: pa.Table, capacity: Capacity, number: int) -> pa.Table:
    """The pieces with `sequence_id` and `offset`; `number` leads the ids of these sequences."""
    rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
    sequence, offset = best_fit(rows.column("length").to_numpy(), capacity)
    return (rows.append_column("sequence_id", pa.array(sequence + (number << 32)))
            .append_column("offset", pa.array(offset)))


def pack_in_order(pieces: DataFrame, time: str, capacity: Capacity = Capacity()) -> DataFrame:
    """`pack` within consecutive ranges of the column `time`, from 0 to 1; sequences are numbered in the ranges' order."""
    total = pieces.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("tokens")).first()
    ranges = max(LEAST_RANGES, -(-total["n"] // PIECES_PER_TASK), -(-total["tokens"] // TOKENS_PER_RANGE))

    def fill(rows: pa.Table) -> pa.Table:
        return _filled(rows.drop_columns("_range"), capacity, rows.column("_range")[0].as_py())

    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("_range", F.least(F.floor(F.col(time) * ranges), F.lit(ranges - 1)).cast("long"))
            .groupBy("_range").applyInArrow(fill, f"{shape}, sequence_id long, offset long"))


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add `sequence_id` and `offset` to a stored table of pieces with doc_id, piece and length.

    Pieces are dealt evenly over tasks, each of which fills sequences of its own.
    """
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            rows = _filled(pa.Table.from_batches(held), capacity, TaskContext.get().partitionId())
            yield from rows.to_batches(max_chunksize=10_000)

    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.repartition(tasks, "doc_id", "piece")
            .mapInArrow(fill, f"{shape}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity(),
                   with_ids: bool = False, time: str | None = None) -> DataFrame:
    """All documents as pieces with their place in a sequence; only documents longer than a sequence are cut.

    With `time`, the documents' column of training times, sequences keep to that order.
    """
    pieces = materialize(tokenize(docs, tokenizer, capacity.tokens, with_ids=with_ids, time=time))
    return pack_in_order(pieces, time, capacity) if time else pack(pieces, capacity)
