"""The trie of conversation prefixes: what conversations share from their first turn on.

A node stands for a distinct sequence of first turns, known by a digest that
each further turn changes.  Most conversations soon go their own way, so a
count-min sketch of all digests screens them first: where it estimates one, the
prefix is proven to be in one conversation only, and its node is written where
it lies.  Only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.llm.frequent_keys import join_counted
from adspark.operators.ordered_groups import OrderedGroups
from adspark.session import materialize

NODE = ["depth", "p1", "p2"]
# The sketch has two rows of at most so many cells, one bit each, 32 MB in all.
MOST_CELLS = 1 << 27
# Cells of a row for each prefix, while that keeps below the limit.
CELLS_PER_PREFIX = 4
# Cells that travel together.
SLICE = 1 << 20
# Conversation ids in one piece of a node's list span at most so many numbers.
ID_SPAN = 1 << 13


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn: depth, the digests of the prefix (p1, p2) and of the one before (q1, q2),
    bytes of the text, and whether the conversation ends here."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("d1"), F.xxhash64(F.lit(2), role, text).alias("d2"),
        F.octet_length(text).cast("long").alias("bytes"))
    groups = OrderedGroups(hashed, "conv_id", ["turn", "d1", "d2"])
    rows = groups.running(groups.rows, "depth", F.lit(1).cast("long"))
    for k in (1, 2):
        # A turn's share depends on its place, so that the combination tells the order of the turns.
        rows = groups.running(rows.withColumn(f"z{k}", F.xxhash64(F.lit(k), "depth", "d1", "d2")),
                              f"p{k}", F.col(f"z{k}"), F.bit_xor, _xor)
        rows = rows.withColumn(f"q{k}", _xor(F.col(f"p{k}"), F.col(f"z{k}")))
    return groups.marked_last(rows, "last").select("conv_id", "depth", "p1", "p2", "q1", "q2", "bytes", "last")


class Sketch:
    """A count-min sketch whose counts stop at two: `repeated` has a bit for each cell that was met more than once."""

    def __init__(self, cells: int, repeated: np.ndarray):
        self.cells, self.repeated = cells, repeated

    @staticmethod
    def places(cells: int, p1: np.ndarray, p2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return p1.view(np.uint64) % np.uint64(cells), p2.view(np.uint64) % np.uint64(cells) + np.uint64(cells)

    def may_repeat(self, p1: np.ndarray, p2: np.ndarray) -> np.ndarray:
        """False where the estimate is one: the smaller count of a prefix's two cells."""
        a, b = ((self.repeated[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
                for place in self.places(self.cells, p1, p2))
        return (a & b).astype(bool)


def _longs(part: pa.RecordBatch, column: str) -> np.ndarray:
    return part.column(column).to_numpy(zero_copy_only=False)


def _bits(places: np.ndarray) -> np.ndarray:
    bits = np.zeros(SLICE, bool)
    bits[places] = True
    return np.packbits(bits, bitorder="little")


def count_prefixes(prefixes: DataFrame) -> Sketch:
    """The sketch of all prefixes: each task counts its own, slices of cells are merged, the driver gets one bit a cell."""
    wanted = prefixes.count() * CELLS_PER_PREFIX
    cells = min(MOST_CELLS, max(SLICE // 2, 1 << max(wanted - 1, 1).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = [np.concatenate(Sketch.places(cells, _longs(part, "p1"), _longs(part, "p2"))) for part in batches]
        if met:
            places, counts = np.unique(np.concatenate(met), return_counts=True)
            numbers = (places // np.uint64(SLICE)).astype(np.int32)
            for number in np.unique(numbers):
                here = numbers == number
                offsets = places[here] % np.uint64(SLICE)
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([number], pa.int32()), "once": [zlib.compress(_bits(offsets), 1)],
                    "again": [zlib.compress(_bits(offsets[counts[here] > 1]), 1)]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = once = again = None
        for row in (row for part in batches for row in part.to_pylist()):
            if row["slice"] != number:
                if number is not None:
                    yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "again": [again.tobytes()]})
                number, once, again = row["slice"], np.zeros(SLICE // 8, np.uint8), np.zeros(SLICE // 8, np.uint8)
            new, more = (np.frombuffer(zlib.decompress(row[c]), np.uint8) for c in ("once", "again"))
            again |= more | (once & new)
            once |= new
        if number is not None:
            yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "again": [again.tobytes()]})

    slices = (prefixes.select("p1", "p2").mapInArrow(count, "slice int, once binary, again binary")
              .repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, "slice int, again binary"))
    repeated = np.zeros(2 * cells // 8, np.uint8)
    for row in slices.collect():
        repeated[row["slice"] * SLICE // 8:][:SLICE // 8] = np.frombuffer(row["again"], np.uint8)
    return Sketch(cells, repeated)


def _screened(prefixes: DataFrame, sketch: Sketch) -> DataFrame:
    """Prefixes with `shared` and `below_shared`: whether the prefix, and the one before it, may be shared."""
    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            shared = sketch.may_repeat(_longs(part, "p1"), _longs(part, "p2"))
            # The empty prefix belongs to all conversations.
            above = sketch.may_repeat(_longs(part, "q1"), _longs(part, "q2")) | (_longs(part, "depth") == 1)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared), pa.array(above)],
                                             [*part.schema.names, "shared", "below_shared"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return prefixes.mapInArrow(screen, f"{fields}, shared boolean, below_shared boolean")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and comma-joined.

    Ids are joined to longer pieces before a node's pieces meet in one task,
    which hashes them one after another and holds one at a time.
    """
    pieces = ends.groupBy(*NODE, F.expr(f"conv_id div {ID_SPAN}").alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashing = None, None
        for part in batches:
            done = []
            for *key, ids in zip(*(part.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key != node:
                    if node:
                        done.append((*node, hashing.hexdigest()))
                    node, hashing = key, sha256()
                else:
                    hashing.update(b",")
                hashing.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip([*NODE, "ends_sha256"], zip(*done))))
        if node:
            yield pa.RecordBatch.from_pydict(dict(zip([*NODE, "ends_sha256"], ([v] for v in (*node, hashing.hexdigest())))))

    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
            .select(*NODE, "ids").mapInArrow(digest, "depth bigint, p1 bigint, p2 bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    `turns` has conv_id, turn, role and text; `conversations` may name further
    conv_ids, each once or more, that have no turns.  Nulls in role and text
    count as empty, null turns come first, and turns with the same number
    follow in the order of a hash of role and text.  Repeated rows are turns of
    their own.  Rows without conv_id are left out, other columns are ignored,
    and without conversations there are no nodes.

    A node has conv_id, the smallest of its members, which are the
    conversations that start with it; depth; its parent's conv_id; n_convs,
    its members; n_children; n_leaves, the childless nodes of its subtree;
    saved_tokens, over its subtree the bytes of each node's last text for all
    members but one; and ends_sha256, a digest of the members that end there.
    """
    prefixes = materialize(_prefixes(turns))
    screened = materialize(_screened(prefixes, count_prefixes(prefixes)))
    root = [F.lit(0).cast("long").alias(c) for c in ("depth", "p1", "p2", "q1", "q2", "bytes")]
    roots = screened.where("depth = 1").select("conv_id", *root, F.lit(False).alias("last"))
    if conversations is not None:
        silent = (conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
                  .join(roots.select("conv_id"), "conv_id", "left_anti"))
        roots = roots.unionByName(silent.select("conv_id", *root, F.lit(True).alias("last")))
    members = screened.where("shared").select(*roots.columns).unionByName(roots)
    nodes = materialize(members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("bytes").alias("bytes"),
        F.min("q1").alias("q1"), F.min("q2").alias("q2")))

    tails = screened.where("not shared")
    above = [(F.col("depth") - 1).alias("depth"), F.col("q1").alias("p1"), F.col("q2").alias("p2")]
    children = (nodes.where("depth > 0").select(*above).unionByName(tails.where("below_shared").select(*above))
                .groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children")))
    counted = materialize(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))

    # What a node adds to its subtree is noted at its smallest member.  The sum over a subtree is then that of all
    # members from this depth on, and each member's sums run along its own turns.
    noted = counted.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
                           (F.col("n_children") == 0).cast("long").alias("leaf"))
    along = members.select("conv_id", *NODE).join(noted, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"])
    ended = tails.where("last").select("conv_id", "depth", *[F.lit(None).cast("long").alias(c) for c in ("p1", "p2")],
                                       F.lit(0).cast("long").alias("saved"), F.lit(1).cast("long").alias("leaf"))
    upwards = OrderedGroups(along.unionByName(ended).withColumn("_up", -F.col("depth")), "conv_id", ["_up"])
    summed = upwards.running(upwards.rows, "n_leaves", F.col("leaf"))
    summed = upwards.running(summed, "saved_tokens", F.col("saved")).where("p1 is not null")
    sums = summed.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    nothing = F.sha2(F.lit(""), 256)
    ends = _end_digests(members.where("last").select(*NODE, "conv_id"))
    facts = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    grouped = materialize(counted.join(sums, NODE).join(ends, NODE, "left").select(
        *facts[:-1], F.coalesce("ends_sha256", nothing).alias("ends_sha256"), "q1", "q2"))
    own = tails.select(
        "conv_id", "depth", F.lit(1).cast("long").alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
        "q1", "q2", "below_shared")

    parents = counted.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("p1").alias("q1"), F.col("p2").alias("q2"),
        F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    # The sketch may prove a prefix single and not the next one, which then has no parent among the grouped nodes.  Both
    # are in the same one conversation.
    below = join_counted(grouped.where("depth > 0").unionByName(own.where("below_shared").drop("below_shared")),
                         parents, ["depth", "q1", "q2"], "siblings", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "conv_id"))
    shape = ["conv_id", "depth", "parent_conv_id", *facts[2:]]
    return (below.select(*shape)
            .unionByName(own.where("not below_shared").withColumn("parent_conv_id", F.col("conv_id")).select(*shape))
            .unionByName(grouped.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*shape)))
