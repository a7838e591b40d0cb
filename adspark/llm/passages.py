"""Removal of passages that occur more than once in a corpus, found by sparse prefix doubling.

A position is named by the text that starts there.  The name for twice the
length is the pair of the names at the position and half-way through it, so a
few doublings name every string of PASSAGE bytes.  Sorting all positions of a
corpus by name would move many times its size; instead:

1. Every string of PASSAGE bytes is represented by the smallest name of ANCHOR
   bytes inside it, its anchor.  Neighbouring strings share an anchor, and equal
   strings have equal anchors.  Spark sorts these runs of strings by their
   anchor's name; those whose anchor is unique are done.
2. Runs that are equal as a whole are repeated, and done as well.  Runs that
   repeat within a slice of texts are settled there, before anything is sorted.
3. The rest, at the edges of repeated passages, are compared string by string
   at the full length with all others of the same anchor.  Where an anchor has
   many different runs, as a passage that a large part of the corpus quotes,
   Spark counts their strings by name instead, so no task holds the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adspark.llm.batches import batch, by_bytes, joined
from adspark.llm.frequent_keys import join_counted
from adspark.session import materialize, shuffle_partitions

PASSAGE = 200
ANCHOR = 64
SLICE_BYTES = 1 << 20
# Bytes of runs compared at once in the last step; a single anchor's runs stay together.
COMPARED_BYTES = 4 << 20
# An anchor with more different runs than this is not compared in one task.
CROWD = 10_000


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A name for each pair of names."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += b
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the ANCHOR bytes and of the PASSAGE bytes from each position that has so many after it."""
    n = len(data) - 7
    # Eight bytes name themselves.
    now, length, anchors = np.ndarray((n,), "<u8", data.tobytes(), strides=(1,)).copy(), 8, None
    while length < 128:
        now = _pair(now[:-length], now[length:])
        length *= 2
        if length == ANCHOR:
            anchors = now
    # Two overlapping names cover a length that is no power of two.
    rest = PASSAGE - length
    return anchors, _pair(now[:-rest], now[rest:])


def _sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    return np.minimum(keys[:len(keys) - (width - reach)], keys[width - reach:]) if width > reach else keys


def runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor, in texts that follow one another from `starts`.

    Returns each run's text number, first position in the text, number of
    strings, anchor name, and a name for all its bytes.
    """
    if len(data) < PASSAGE:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64))
    anchors, full = names(data)
    # The leftmost of equal names wins, so that equal strings choose the same place in themselves.
    places = np.arange(len(anchors), dtype=np.uint64)
    keys = (anchors & np.uint64(0xFFFFFFFF00000000)) | places
    least = _sliding_least(keys, PASSAGE - ANCHOR + 1)[:len(full)] & np.uint64(0xFFFFFFFF)
    inside = np.zeros(len(full) + 1, bool)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        inside[a:max(a, b - PASSAGE + 1)] = True
    inside[-1] = False
    text = np.searchsorted(starts, np.arange(len(full)), side="right")
    new = np.ones(len(full) + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[:-2]
    first = np.flatnonzero(new[:-1] & inside[:-1])
    last = np.flatnonzero(inside[:-1] & (new[1:] | ~inside[1:]))
    anchor = least[first].astype(np.int64)
    shape = ((last - first) << 16 | (anchor - first)).astype(np.uint64)
    whole = _pair(_pair(full[first], full[last]), shape)
    row = text[first] - 1
    return row, first - starts[row], last - first + 1, anchors[anchor].view(np.int64), whole.view(np.int64)


def _rows(docs: DataFrame) -> DataFrame:
    """doc_id, text as bytes, and a key of both that tells rows apart even where ids repeat."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))


def settled(row: np.ndarray, at: np.ndarray, strings: np.ndarray, anchor: np.ndarray,
            whole: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of a slice of texts, in their order there, with equal ones told once.

    One of equal runs stays, with their number in `copies`.  All of them are
    repeated, whatever other slices hold, so neighbours among them are joined
    to stretches; each has a name of its own for an anchor, and two copies.
    """
    _, first, same, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    repeated = times[same] > 1
    follows = np.append(False, repeated[1:] & repeated[:-1] & (row[1:] == row[:-1])
                        & (at[1:] == at[:-1] + strings[:-1]))
    opens = np.flatnonzero(repeated & ~follows)
    closes = np.flatnonzero(repeated & ~np.append(follows[1:], False))
    own = _pair(row[opens].view(np.uint64), at[opens].astype(np.uint64)).view(np.int64)
    return tuple(np.concatenate(pair) for pair in (
        (row[first], row[opens]), (at[first], at[opens]),
        (strings[first], at[closes] + strings[closes] - at[opens]),
        (anchor[first], own), (whole[first], own), (times, np.full(len(opens), 2))))


def _all_runs(rows: DataFrame) -> DataFrame:
    schema = pa.schema([("row", pa.int64()), ("at", pa.int32()), ("strings", pa.int32()), ("anchor", pa.int64()),
                        ("whole", pa.int64()), ("copies", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", SLICE_BYTES):
            text, at, strings, anchor, whole = runs(*joined(part.column("text")))
            if len(text):
                row = part.column("row").to_numpy()[text]
                row, at, strings, anchor, whole, copies = settled(row, at, strings, anchor, whole)
                yield batch(schema, row, at.astype(np.int32), strings.astype(np.int32), anchor, whole, copies)

    return rows.select("row", "text").mapInArrow(
        find, "row long, at int, strings int, anchor long, whole long, copies long")


def _compared(edges: DataFrame) -> DataFrame:
    """Repeated stretches among runs with their `bytes`, compared string by string within each anchor."""
    schema = pa.schema([("row", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])

    def compare_rows(rows: pa.Table) -> pa.RecordBatch:
        data, starts = joined(rows.column("bytes"))
        full = names(data)[1]
        count = rows.column("strings").to_numpy().astype(np.int64)
        run = np.repeat(np.arange(len(count)), count)
        offset = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        _, same, times = np.unique(full[starts[run] + offset], return_inverse=True, return_counts=True)
        # A run that stands for several equal ones repeats all its strings.
        repeated = (times[same] > 1) & rows.column("single").to_numpy(zero_copy_only=False)[run]
        opens = repeated & ~np.append(False, repeated[:-1] & (run[1:] == run[:-1]))
        closes = repeated & ~np.append(repeated[1:] & (run[1:] == run[:-1]), False)
        of = run[opens]
        at = rows.column("at").to_numpy()[of]
        return batch(schema, rows.column("row").combine_chunks().take(pa.array(of)), (at + offset[opens]).astype(np.int32),
                     (at + offset[closes] + PASSAGE).astype(np.int32))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in by_bytes(batches, "bytes", COMPARED_BYTES):
            anchors = part.column("anchor").to_numpy()
            if size > COMPARED_BYTES:
                # Rows are sorted by anchor: what is held is complete up to where the anchor changes.
                before = held[-1].column("anchor")[-1].as_py()
                cut = int(np.searchsorted(anchors != before, True)) if (anchors != before).any() else len(anchors)
                held.append(part.slice(0, cut))
                part = part.slice(cut)
                if part.num_rows:
                    yield compare_rows(pa.Table.from_batches(held))
                    held, size = [], 0
            if part.num_rows:
                held.append(part)
            size += part.nbytes
        if held:
            yield compare_rows(pa.Table.from_batches(held))

    return edges.mapInArrow(compare, "row long, start int, stop int")


def _counted(edges: DataFrame) -> DataFrame:
    """What `_compared` returns, with the strings of all runs counted by Spark rather than within each anchor."""
    schema = pa.schema([("name", pa.int64()), ("row", pa.int64()), ("start", pa.int32()), ("single", pa.bool_())])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "bytes", SLICE_BYTES):
            data, starts = joined(part.column("bytes"))
            count = part.column("strings").to_numpy().astype(np.int64)
            run = np.repeat(np.arange(len(count)), count)
            offset = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            yield batch(schema, names(data)[1][starts[run] + offset].view(np.int64), part.column("row").to_numpy()[run],
                        (part.column("at").to_numpy()[run] + offset).astype(np.int32),
                        part.column("single").to_numpy(zero_copy_only=False)[run])

    strings = materialize(edges.mapInArrow(name, "name long, row long, start int, single boolean"))
    repeated = strings.groupBy("name").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    found = join_counted(strings.where("single"), repeated, ["name"], "times")
    # Neighbouring strings have the same distance between their place in the text and their rank.
    rank = F.dense_rank().over(Window.partitionBy("row").orderBy("start"))
    return (found.select("row", "start", (F.col("start") - rank).alias("stretch")).groupBy("row", "stretch")
            .agg(F.min("start").alias("start"), (F.max("start") + PASSAGE).alias("stop")).drop("stretch"))


def _pieces(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """The runs of `edges` with their `bytes`."""
    wanted = edges.groupBy("row").agg(F.collect_list(F.struct("at", "strings", "anchor", "single")).alias("edges"))
    schema = pa.schema([("row", pa.int64()), ("at", pa.int32()), ("strings", pa.int32()), ("anchor", pa.int64()),
                        ("single", pa.bool_()), ("bytes", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", SLICE_BYTES):
            out = [(row, e["at"], e["strings"], e["anchor"], e["single"],
                    text[e["at"]:e["at"] + e["strings"] + PASSAGE - 1])
                   for row, text, edges in zip(*(part.column(c).to_pylist() for c in ("row", "text", "edges")))
                   for e in edges]
            yield batch(schema, *map(list, zip(*out)))

    # Equal rows of the table have equal edges, which must count once for each row: they are repeated as a whole already.
    return (rows.join(wanted, "row").select("doc_id", "text", "row", "edges")
            .mapInArrow(cut, "row long, at int, strings int, anchor long, single boolean, bytes binary"))


def repeated_stretches(rows: DataFrame) -> DataFrame:
    """`row`, `start`, `stop`: stretches covered by strings of PASSAGE bytes that occur elsewhere too."""
    anchor, whole = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    found = (_all_runs(rows).repartition(shuffle_partitions(rows.sparkSession), "anchor")
             .withColumn("equal", F.sum("copies").over(whole))
             .withColumn("nth", F.row_number().over(whole.orderBy("row", "at")))
             .withColumn("all", F.sum("copies").over(anchor))
             .withColumn("fewest", F.min("equal").over(anchor))
             .withColumn("different", F.count_if(F.col("nth") == 1).over(anchor)))
    # Of equal runs one stands for all when a different run has the same anchor.
    edge = (F.col("all") > F.col("equal")) & (F.col("fewest") == 1) & (F.col("nth") == 1)
    found = materialize(found.where((F.col("equal") > 1) | edge).select(
        "row", "at", "strings", "anchor", (F.col("equal") == 1).alias("single"), edge.alias("edge"),
        (F.col("different") > CROWD).alias("crowded")))
    equal = found.where(~F.col("single")).select(
        "row", F.col("at").alias("start"), (F.col("at") + F.col("strings") + PASSAGE - 1).alias("stop"))
    crowded = found.where("edge and crowded")
    edges = (_pieces(rows, found.where("edge and not crowded"))
             .repartition(shuffle_partitions(rows.sparkSession), "anchor").sortWithinPartitions("anchor"))
    stretches = equal.unionByName(_compared(edges))
    # Most corpora have no such anchor; then the texts need not be read once more.
    return stretches if crowded.isEmpty() else stretches.unionByName(_counted(_pieces(rows, crowded)))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that belong to a repeated string of PASSAGE bytes.

    Returns doc_id, n_bytes, n_removed, n_spans and `kept`, the remaining bytes
    joined.  Null texts count as empty; texts shorter than PASSAGE bytes stay.
    Every occurrence is removed, the first one too.
    """
    rows = _rows(docs)
    spans = repeated_stretches(rows).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.binary())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", SLICE_BYTES):
            out = []
            for text, found in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                kept, end, removed, count = [], 0, 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in found or ()):
                    if start > end or not count:
                        kept.append(text[end:start])
                        count += 1
                        end = start
                    removed += max(0, stop - end)
                    end = max(end, stop)
                kept.append(text[end:])
                out.append((len(text), removed, count, b"".join(kept)))
            yield batch(schema, part.column("doc_id"), *map(list, zip(*out)))

    return (rows.join(spans, "row", "left").select("doc_id", "text", "row", "spans")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def passage_report(docs: DataFrame) -> DataFrame:
    """`without_repeats` with a digest in place of the remaining bytes."""
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                        F.sha2("kept", 256).alias("kept_sha256"))
