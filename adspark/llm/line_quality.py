"""Quality rules: measures of each text, and lines that repeat across the documents of a host.

A line that stands in a large share of a host's documents is furniture:
navigation, notices, signatures.  Such lines are removed, and documents that
lose most of their words with them are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.batches import batch, by_bytes
from adspark.session import materialize

SLICE_BYTES = 4 << 20
# A line is removed when more than this share of a host's different texts have it, and more than so many.
LINE_SHARE = 0.1
LINE_DOCUMENTS = 3
# A document is rejected when more than this share of its words was in removed lines.
LOST_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"

_MEASURES = pa.schema([
    ("doc_id", pa.int64()), ("host", pa.string()), ("text_key", pa.int64()), ("n_words", pa.int64()),
    ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("lines", pa.list_(pa.int64())), ("line_words", pa.list_(pa.int64()))])
_MEASURES_DDL = ("doc_id long, host string, text_key long, n_words long, word_chars long, n_symbols long, "
                 "n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<long>")


def _key(text: bytes) -> int:
    return int.from_bytes(blake2b(text, digest_size=8).digest(), "little", signed=True)


def line_key(line: bytes) -> int:
    """A line's key after normalisation: lower case, one space between words."""
    return _key(b" ".join(line.lower().split()))


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    # Pairs are numbered first, so that a window's number fits 64 bits for texts of any length.
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    twice = count[which] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:len(words) - 2 + shift] |= twice
    return int(inside.sum())


def _measure(text: bytes) -> tuple:
    words = text.split()
    # Continuation bytes of UTF-8 are no code points of their own.
    raw = np.frombuffer(b"".join(words), np.uint8)
    chars = len(raw) - int(np.count_nonzero((raw & 0xC0) == 0x80))
    lines = [line for line in text.split(b"\n") if line.strip()]
    sizes: dict[int, int] = {}
    for line in lines:
        key = line_key(line)
        sizes[key] = sizes.get(key, 0) + len(line.split())
    return (_key(text), len(words), chars, len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), list(sizes), list(sizes.values()))


def _measures(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", SLICE_BYTES):
            rows = [_measure(t or b"") for t in part.column("text").to_pylist()]
            yield batch(_MEASURES, part.column("doc_id"), part.column("host"), *map(list, zip(*rows)))

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(measure, _MEASURES_DDL)


def frequent_lines(measures: DataFrame) -> DataFrame:
    """Per host and different text: the words it loses and the keys of the lines to remove.

    Exact copies of a text count as one document, so copies do not turn the
    lines of an ordinary text into furniture.
    """
    texts = measures.groupBy("host", "text_key").agg(F.first("lines").alias("lines"),
                                                     F.first("line_words").alias("line_words"))
    lines = texts.select("host", "text_key", F.explode(F.arrays_zip("lines", "line_words")).alias("l")).select(
        "host", "text_key", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    hosts = measures.select("host", "text_key").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    counts = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LINE_DOCUMENTS)
    frequent = counts.join(hosts, "host").where(F.col("n") > LINE_SHARE * F.col("texts")).select("host", "line")
    return lines.join(frequent, ["host", "line"]).groupBy("host", "text_key").agg(
        F.sum("words").alias("lost_words"), F.collect_list("line").alias("removed_lines"))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its measures and whether it is kept.

    `source` is the host; a null one is a host of its own, and so is an empty
    one.  Null and empty texts have no words and fail.  `lost_words` counts the
    words in removed lines, whose keys are in `removed_lines`.
    """
    measures = materialize(_measures(docs))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lost = F.coalesce("lost_words", F.lit(0))
    return measures.drop("lines", "line_words").join(frequent_lines(measures), ["host", "text_key"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (lost <= LOST_SHARE * F.col("n_words"))).alias("kept"),
        lost.alias("lost_words"), "removed_lines")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The kept documents as doc_id and text, without the lines that repeat across their host."""
    kept = quality_report(docs).where("kept").select("doc_id", "removed_lines")
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(kept, "doc_id")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", SLICE_BYTES):
            texts = []
            for text, removed in zip(part.column("text").to_pylist(), part.column("removed_lines").to_pylist()):
                if removed:
                    text = "\n".join(x for x in text.split("\n") if line_key(x.encode()) not in removed)
                texts.append(text)
            yield batch(pa.schema([("doc_id", pa.int64()), ("text", pa.string())]), part.column("doc_id"), texts)

    return rows.mapInArrow(strip, "doc_id long, text string")
