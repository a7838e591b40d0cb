"""Near duplicates by compressed minimum hashes, banding and exact verification.

A text is the set of its five-word shingles.  For each of many hash functions
the smallest hash of the set is kept as a register: its number of leading
zeros and the bits that follow, sixteen in all.  Texts that agree on all
registers of a band meet; the agreement of their registers, corrected for
chance collisions, estimates their similarity; and what may reach the
threshold is verified on the full sets.  First every text is compared with a
few others of its band, which connects most of a large group; then all pairs
that share a band and are still unconnected are compared on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.batches import batch, by_bytes
from adspark.llm.components import connected
from adspark.session import materialize

WORDS = 5
# Texts are linked when 100 * intersection >= PERCENT * union.
PERCENT = 75
BANDS, ROWS = 24, 4
# A register keeps a six-bit count of leading zeros and the ten bits after the first one.
MANTISSA = 10
# An estimate from all registers strays from the truth by less than this, but for one pair in thousands.  Such a pair
# stays unconnected, and is then compared on the full sets.
MARGIN = 0.15
# Sets of a band with which the unconnected ones are compared in each turn after the first.
LEADERS = 2
# Turns with leaders go on while more than one comparison in so many finds a link; all other pairs are left to the blocks.
WORTHWHILE = 10
SLICE_BYTES = 2 << 20
# Unconnected texts meet in blocks of so many shingles; each text counts as TEXT_SIZE more, so a block has 1000 at most.
BLOCK_SIZE, TEXT_SIZE = 2_000_000, 2_000
# Shingles whose places in all texts of two blocks are held at once.
COLUMNS = 2048

_FACTORS = np.random.default_rng(7).integers(1, 1 << 62, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = np.random.default_rng(8).integers(0, 1 << 62, BANDS * ROWS, np.uint64)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class Shingler:
    """Shingle sets of texts as sorted 64-bit hashes; word hashes are remembered."""

    def __init__(self):
        self.words: dict[bytes, int] = {}

    def _word(self, word: bytes) -> int:
        known = self.words.get(word)
        if known is None:
            if len(self.words) > 300_000:
                self.words.clear()
            known = self.words[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return known

    def shingles(self, text: bytes) -> np.ndarray:
        words = text.translate(_LOWER).split()
        if not words:
            return np.zeros(0, np.uint64)
        codes = np.fromiter(map(self._word, words), np.uint64, len(words))
        n = max(1, len(codes) - WORDS + 1)
        total = np.full(n, min(len(codes), WORDS), np.uint64)
        for k in range(min(len(codes), WORDS)):
            total = _mixed(total + codes[k:k + n])
        return np.unique(total)


def registers(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers of many non-empty sets, whose hashes follow one another from `starts`; one row per set."""
    out = np.empty((len(starts), len(_FACTORS)), np.uint16)
    for k, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        # The upper half of the product is the hash; its smallest value is rarely zero.
        low = np.minimum.reduceat((shingles * factor + offset) >> np.uint64(20), starts)
        exponent = np.frexp(low.astype(np.float64) + 1)[1]
        zeros = 45 - exponent
        mantissa = np.ldexp(low.astype(np.float64) + 1, MANTISSA + 1 - exponent).astype(np.int64) & ((1 << MANTISSA) - 1)
        out[:, k] = zeros << MANTISSA | mantissa
    return out


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less the share that agrees by chance.

    Two unrelated minima have the same leading zeros about one time in three
    and then the same mantissa one time in 2 ** MANTISSA.
    """
    chance = 1 / (3 << MANTISSA)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


_SKETCH = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                     ("registers", pa.binary()), ("bands", pa.list_(pa.int64()))])


def sketches(docs: DataFrame) -> DataFrame:
    """Per document the size and a 128-bit key of its shingle set, its registers, and the hash of each band."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for part in by_bytes(batches, "text", SLICE_BYTES):
            sets = [shingler.shingles(t or b"") for t in part.column("text").to_pylist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            keys: list = [None] * len(sets)
            marks, bands = list(keys), list(keys)
            if len(full):
                starts = np.cumsum(sizes[full]) - sizes[full]
                found = registers(np.concatenate([sets[k] for k in full]), starts)
                banded = np.zeros((len(full), BANDS), np.uint64)
                for row in range(ROWS):
                    banded = _mixed(banded + found[:, row::ROWS].astype(np.uint64) + np.uint64(row + 1))
                banded = _mixed(banded + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                for n, k in enumerate(full):
                    keys[k] = blake2b(sets[k].tobytes(), digest_size=16).digest()
                    marks[k], bands[k] = found[n].tobytes(), banded[n]
            yield batch(_SKETCH, part.column("doc_id"), sizes, keys, marks, bands)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, registers binary, bands array<long>")


def _likely(pairs: DataFrame) -> DataFrame:
    """Pairs a, b whose registers ra and rb leave the threshold within reach."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                left, right = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint16)
                               .reshape(part.num_rows, -1) for c in ("ra", "rb"))
                near = pa.array(estimated_similarity(left, right) >= PERCENT / 100 - MARGIN)
                yield batch(schema, part.column("a").filter(near), part.column("b").filter(near))

    return pairs.select("a", "b", "ra", "rb").mapInArrow(compare, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs a, b whose full shingle sets reach the threshold."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("ta")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("tb")), "b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, last, known = Shingler(), None, None
        for part in by_bytes(batches, "ta", SLICE_BYTES):
            close = []
            for b, ta, tb in zip(*(part.column(c).to_pylist() for c in ("b", "ta", "tb"))):
                if b != last:
                    last, known = b, shingler.shingles(tb)
                own = shingler.shingles(ta)
                common = len(own) + len(known) - len(np.union1d(own, known))
                close.append(100 * common >= PERCENT * (len(own) + len(known) - common))
            near = pa.array(close, pa.bool_())
            yield batch(schema, part.column("a").filter(near), part.column("b").filter(near))

    return both.select("a", "b", "ta", "tb").mapInArrow(verify, "a long, b long")


def _leaders(members: DataFrame, turn: int) -> DataFrame:
    """Per band with unconnected members: some of its members, drawn anew in each band and turn."""
    # At first the member that meets most others leads, the same one in most bands of a group.  Where copies were
    # edited apart from one text, that is the text itself, often the only one that all of them are close to.
    draws = [F.xxhash64("doc_id", "band", F.lit(turn * LEADERS + n)) for n in range(LEADERS)] if turn else [-F.col("met")]
    first = [F.min(F.struct(draw.alias("draw"), "doc_id", "part")) for draw in draws]
    found = members.groupBy("band").agg(F.min("part").alias("p"), F.max("part").alias("q"), F.array(*first).alias("l"))
    return (found.where("p <> q").select("band", F.explode("l").alias("l"))
            .select("band", F.col("l.doc_id").alias("leader"), F.col("l.part").alias("of")))


def _shingled(texts: DataFrame) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for part in by_bytes(batches, "text", SLICE_BYTES):
            yield batch(schema, part.column("doc_id"),
                        [shingler.shingles(t or b"").tobytes() for t in part.column("text").to_pylist()])

    return texts.select("doc_id", "text").mapInArrow(cut, "doc_id long, shingles binary")


def common_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set numbered in `left` shares with each in `right`, another one than itself."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int((count > 1).sum()), COLUMNS):
        start, stop = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(sets), int(column[stop - 1]) - first + 1), np.float32)
        has[row[start:stop], column[start:stop] - first] = 1
        common += has[left] @ has[right].T
    return common


def _meetings(members: DataFrame) -> DataFrame:
    """Members of bands with several parts, dealt to pairs of blocks so that any two of different parts meet.

    The largest part of a band is connected already, so its blocks meet those
    of the other parts only, not each other.
    """
    marks = [F.bit_xor(F.xxhash64("doc_id", F.lit(n))).alias(f"mark{n}") for n in range(2)]
    parts = members.groupBy("band", "part").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("n_shingles") + TEXT_SIZE).alias("size"), *marks)
    bands = parts.groupBy("band").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("n").alias("n"), F.sum("size").alias("size"),
        F.max(F.struct("size", "part")).alias("most"), *[F.bit_xor(f"mark{n}").alias(f"mark{n}") for n in range(2)])
    # Bands with the same members need one comparison.
    bands = (bands.where("parts > 1").groupBy("n", "mark0", "mark1")
             .agg(F.min(F.struct("band", "size", "most")).alias("b")).select("b.*"))
    large = F.col("size") > BLOCK_SIZE
    bands = bands.select(
        "band", F.when(large, F.col("most.part")).alias("main"),
        F.ceil((F.col("size") - F.when(large, F.col("most.size")).otherwise(0)) / BLOCK_SIZE).alias("open"),
        F.when(large, F.ceil(F.col("most.size") / BLOCK_SIZE)).otherwise(0).alias("closed"))
    draw, inside = F.xxhash64("doc_id"), F.col("part").eqNullSafe(F.col("main"))
    block = F.when(inside, F.col("open") + F.pmod(draw, F.greatest("closed", F.lit(1)))).otherwise(F.pmod(draw, "open"))
    others = F.col("open") + F.when(inside, 0).otherwise(F.col("closed"))
    return (members.join(bands, "band").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
            .select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block",
                    "doc_id", "part"))


def _remaining(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links a, b between all parts that hold near texts of one band, found on the full sets; one for two parts at least."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(rows: pa.Table) -> pa.Table:
        i, j, block, ids, part = (rows.column(c).to_numpy() for c in ("i", "j", "block", "doc_id", "part"))
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        if not len(left) or not len(right):
            return schema.empty_table()
        sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
        size = np.array([len(s) for s in sets])
        common = common_shingles(sets, left, right)
        near = 100 * common >= PERCENT * (size[left][:, None] + size[right] - common)
        a, b = np.nonzero(near & (part[left][:, None] != part[right]))
        a, b = left[a], right[b]
        _, one = np.unique(np.column_stack([part[a], part[b]]), axis=0, return_index=True)
        return pa.table([pa.array(ids[a[one]]), pa.array(ids[b[one]])], schema=schema)

    meetings = materialize(_meetings(members))
    sets = _shingled(texts.join(meetings.select("doc_id").distinct(), "doc_id", "left_semi"))
    return meetings.join(sets, "doc_id").groupBy("band", "i", "j").applyInArrow(compare, "a long, b long")


def near_links(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Verified links a, b that connect the near duplicates among different sets.

    In each band that several sets share, all are compared with one of them,
    the leader.  What is not yet connected is compared again with other
    leaders, as long as that finds many links: so most of a large group costs
    a few comparisons for each member.  Then all pairs that are still
    unconnected are compared.
    """
    entries = materialize(sets.select("doc_id", "n_shingles", F.explode("bands").alias("band")))
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    entries = materialize(entries.join(shared, "band"))
    # Only texts that meet another one anywhere take part in what follows.
    meeting = materialize(entries.groupBy("doc_id").agg(F.sum("n").alias("met")))
    marks = materialize(sets.select("doc_id", "registers").join(meeting, "doc_id", "left_semi"))
    texts = materialize(texts.join(meeting, "doc_id", "left_semi"))
    members = entries.join(meeting, "doc_id").withColumn("part", F.col("doc_id"))
    links, tried, turn = None, None, 0
    while True:
        pairs = (members.join(_leaders(members, turn), "band").where(F.col("part") != F.col("of"))
                 .select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct())
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = materialize(pairs)
        near = _likely(pairs.join(marks.select(F.col("doc_id").alias("a"), F.col("registers").alias("ra")), "a")
                       .join(marks.select(F.col("doc_id").alias("b"), F.col("registers").alias("rb")), "b"))
        found = materialize(_verified(near, texts))
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        parts = connected(links)
        members = (entries.join(parts, entries["doc_id"] == parts["node"], "left")
                   .select("band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("part")))
        if found.count() * WORTHWHILE <= pairs.count():
            members = materialize(members.distinct())
            return links.unionByName(materialize(_remaining(members, texts)))
        turn += 1


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Letters A-Z are lower-cased first.  A text with fewer than five words is
    one shingle.  Null texts and texts without words are linked with nothing.
    Documents with equal sets are one to the search and join its component.
    Rows without a doc_id take the component of an equal set, else none.
    """
    found = materialize(sketches(docs))
    full = found.where("n_shingles > 0")
    same = materialize(full.groupBy("set_key").agg(F.min("doc_id").alias("first")))
    sets = found.join(same, (found["doc_id"] == same["first"]) & (found["set_key"] == same["set_key"]), "left_semi")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    parts = connected(near_links(sets, texts))
    classes = same.join(parts, same["first"] == parts["node"], "left").select(
        F.col("set_key").alias("_key"), F.coalesce("component", "first").alias("component_id"))
    # A set with very many copies makes a skewed join, which adaptive execution splits.
    known = full.join(classes, F.col("set_key") == F.col("_key")).select("doc_id", "n_shingles", "component_id")
    alone = found.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return known.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The first document of each group of near duplicates, with all its columns."""
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
