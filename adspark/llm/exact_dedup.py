"""Exact duplicates through an index of live digests behind cuckoo filters.

Digests are spread over buckets.  Each bucket keeps a cuckoo filter of short
fingerprints and the stored digests themselves: a digest whose fingerprint is
absent is new and costs no further look-up, a hit is verified against the
bucket's stored digests.  Digests can be inserted and deleted; when the filter
overflows it is rebuilt at twice the size from the stored digests.  A task works
through its buckets in turn, so its memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.batches import batch
from adspark.session import materialize, shuffle_partitions

SLOTS = 4
# Stands for a null id, and sorts before every other.
NO_ID = -(1 << 63)
MAX_KICKS = 200
# A digest's bucket is given by so many of its first bytes.
BUCKET_BYTES = 3
# Buckets share one filter until it holds so many digests, some 200 MB; then the next one starts afresh.
FULL = 1_000_000


class CuckooFilter:
    """Sixteen-bit fingerprints in rows of four slots; every fingerprint has two possible rows.

    Keys are unsigned 64-bit integers.  A key that was inserted is always
    reported, another one rarely; deleting needs a key that was inserted.
    """

    def __init__(self, rows: int = 64):
        self.table = np.zeros((rows, SLOTS), np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (keys >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, row, mark):
        return row ^ ((mark.astype(np.int64) * 0x5BD1E995 >> 7) & (len(self.table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys together; False when they do not fit, and the filter must be rebuilt larger."""
        marks, row, second = self._places(keys)
        for turn in range(MAX_KICKS):
            if not len(row):
                return True
            # One newcomer per row and turn takes a free slot; the others wait or try their other row.
            _, chosen = np.unique(row, return_index=True)
            free = self.table[row[chosen]] == 0
            fits = free.any(axis=1)
            at = chosen[fits]
            self.table[row[at], free[fits].argmax(axis=1)] = marks[at]
            full = chosen[~fits]
            if turn:
                # Push out a resident, which moves on to its own other row.
                slot = (marks[full].astype(np.int64) + turn) % SLOTS
                pushed = self.table[row[full], slot].copy()
                self.table[row[full], slot] = marks[full]
                marks[full], row[full] = pushed, self._other(row[full], pushed)
            else:
                row[full] = second[full]
            left = np.ones(len(row), bool)
            left[at] = False
            marks, row, second = marks[left], row[left], second[left]
        return not len(row)

    def delete(self, keys: np.ndarray) -> None:
        for mark, *rows in zip(*self._places(keys)):
            for row in rows:
                slots = np.flatnonzero(self.table[row] == mark)
                if len(slots):
                    self.table[row, slots[0]] = 0
                    break


class LiveDigests:
    """One bucket of the index: the filter, and per stored digest its largest id and its number of rows."""

    def __init__(self):
        self.filter = CuckooFilter()
        self.at: dict[bytes, int] = {}
        self.keep = np.zeros(64, np.int64)
        self.count = np.zeros(64, np.int64)
        self.used = 0

    @staticmethod
    def _keys(digests: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(d[-8:] for d in digests), "<u8")

    def _grow(self) -> None:
        """Rebuild the filter from the stored digests, at least twice as large."""
        rows = 2 * len(self.filter.table)
        while True:
            self.filter = CuckooFilter(rows)
            if len(self.at) < 0.9 * rows * SLOTS and self.filter.insert(self._keys(list(self.at))):
                return
            rows *= 2

    def insert(self, digests: list[bytes], ids: np.ndarray, counts: np.ndarray) -> None:
        """Add rows, given as distinct digests with their largest id and number."""
        hits = self.filter.contains(self._keys(digests)).tolist()
        # A hit may be a false one; only the stored digest tells.
        slots = [self.at.get(d, -1) if hit else -1 for d, hit in zip(digests, hits)]
        fresh = [k for k, slot in enumerate(slots) if slot < 0]
        for k in fresh:
            slots[k] = self.at[digests[k]] = self.used
            self.used += 1
        while self.used > len(self.keep):
            self.keep, self.count = (np.concatenate([x, np.zeros_like(x)]) for x in (self.keep, self.count))
        at = np.array(slots, np.int64)
        new = at[fresh]
        self.keep[new] = np.iinfo(np.int64).min
        self.keep[at] = np.maximum(self.keep[at], ids)
        self.count[at] += counts
        if fresh and not (len(self.at) < 0.9 * self.filter.table.size
                          and self.filter.insert(self._keys([digests[k] for k in fresh]))):
            self._grow()

    def delete(self, digests: list[bytes]) -> None:
        """Forget digests; unknown ones are ignored."""
        known = [d for d in dict.fromkeys(digests) if d in self.at]
        self.filter.delete(self._keys(known))
        for d in known:
            self.count[self.at.pop(d)] = 0


def _combined(frame: pa.RecordBatch) -> pd.DataFrame:
    """Equal digests of a batch as one row, so that a text with very many copies moves as a few rows."""
    rows = frame.to_pandas()
    return rows.groupby("digest", as_index=False, sort=False).agg(keep_id=("keep_id", "max"), n=("n", "sum"))


_ENTRY = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("n", pa.int64())])


def live_index(rows: DataFrame, index: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The index of live digests: `digest`, `keep_id` (largest id) and `n` (rows), one row per digest.

    `rows` has `digest` (32 bytes) and `id`.  `index` is an earlier result to
    extend.  Digests of `withdrawn` are deleted from it before the new rows
    arrive, so a text that comes back counts as new.
    """
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield pa.RecordBatch.from_pandas(_combined(part), _ENTRY, preserve_index=False)

    def stored(live: LiveDigests) -> Iterator[pa.RecordBatch]:
        known = list(live.at.items())
        for start in range(0, len(known), 50_000):
            digests, at = zip(*known[start:start + 50_000])
            at = np.array(at)
            yield batch(_ENTRY, list(digests), live.keep[at], live.count[at])

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        live, last = LiveDigests(), None
        for part in batches:
            if not part.num_rows:
                continue
            if live.used >= FULL and part.column("bucket")[0].as_py() != last:
                yield from stored(live)
                live = LiveDigests()
            last = part.column("bucket")[-1].as_py()
            # A batch may hold all three steps: the earlier index, what is withdrawn, and the new rows.
            for step in (0, 1, 2):
                own = part.filter(pa.array(part.column("step").to_numpy() == step))
                if own.num_rows and step == 1:
                    live.delete(own.column("digest").to_pylist())
                elif own.num_rows:
                    merged = _combined(own)
                    live.insert(merged["digest"].tolist(), merged["keep_id"].to_numpy(), merged["n"].to_numpy())
        yield from stored(live)

    shape = "digest binary, keep_id bigint, n bigint"
    entries = (rows.select("digest", F.col("id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("n"))
               .mapInArrow(combine, shape).withColumn("step", F.lit(2)))
    if index is not None:
        entries = entries.unionByName(index.select("digest", "keep_id", "n").withColumn("step", F.lit(0)))
    if withdrawn is not None:
        gone = withdrawn.select("digest", F.lit(0).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("n"))
        entries = entries.unionByName(gone.withColumn("step", F.lit(1)))
    spread = (entries.withColumn("bucket", F.substring("digest", 1, BUCKET_BYTES))
              .repartition(shuffle_partitions(rows.sparkSession), "digest").sortWithinPartitions("bucket", "step"))
    return spread.mapInArrow(resolve, shape)


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id` (NO_ID for null) and the SHA-256 `digest` of each text, unchanged; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    return docs.select(known.alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every row with the row that stays for its text: the largest doc_id.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Only digests
    are stored and shuffled, never texts.  If a doc_id itself is repeated with
    one text, each of its rows counts and says the same.
    """
    rows = materialize(digests(docs))
    groups = live_index(rows)
    # A text with very many copies makes a skewed join, which adaptive execution splits.
    return rows.join(groups, "digest").select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of rows that repeat a kept id and text, one stays."""
    groups = materialize(duplicate_groups(docs)).select(
        F.col("doc_id").alias("_id"), F.unhex("text_sha256").alias("_digest"), "kept")
    repeated = groups.where("kept").groupBy("_id", "_digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dropped, repeated = groups.where("not kept").select("_id", "_digest"), repeated.select("_id", "_digest")
    digest = F.unhex(F.sha2(F.coalesce(docs["text"], F.lit("")), 256))

    def same(other: DataFrame):
        return docs["doc_id"].eqNullSafe(other["_id"]) & (digest == other["_digest"])

    gone = dropped.unionByName(repeated)
    once = docs.join(gone, same(gone), "left_anti")
    # Only rows that repeat both id and text are compared with one another.
    again = docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again)
