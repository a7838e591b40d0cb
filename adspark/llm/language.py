"""Language identification: known words first, shorter and shorter character runs for the rest.

A word that was seen in training adds its log frequency in each language.  An
unseen word is scored by its runs of five characters; if none of them is known
by those of four, and so on down to single letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.batches import batch, by_bytes
from adspark.llm.samples import chosen
from adspark.session import materialize

# Labelled documents that the frequencies are learnt from, about; chosen by a hash of their id.
TRAINING_DOCUMENTS = 8_000
LONGEST_RUN = 5
# Rarer words and runs say little and are left to the next shorter runs.
LEAST_COUNT = 3
SLICE_BYTES = 4 << 20
# Words a task remembers the scores of at a time.
REMEMBERED = 300_000
UNKNOWN = "und"

_LETTERS = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class Model:
    """What is known of words and of character runs; in runs, words are marked at both ends.

    Both name a row of `table`: the log frequency in each language, less the
    mean of the row.  Row 0 is zero and stands for what is unknown.
    """

    languages: list[str]
    words: dict[str, int]
    runs: dict[str, int]
    table: np.ndarray


def train(docs: DataFrame) -> Model:
    """Learn from `id`, `text` and `lang`; rows without a language or text are left out.

    Each language gets an equal part of the sample, so that rare ones are learnt too.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # One row per language.
    counts = materialize(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows")))
    part = TRAINING_DOCUMENTS / max(1, counts.count())
    sample = labelled.join(F.broadcast(counts), "lang").where(chosen("id", part, F.col("_rows")))
    words = (sample.select("lang", F.explode(F.split(F.lower("text"), "[^\\p{L}]+")).alias("word"))
             .where("word <> ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))).persist()
    marked = F.concat(F.lit("<"), "word", F.lit(">"))
    runs = [words.where(F.length("word") + 2 >= n).select("lang", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") + 3 - n), partial(_run, marked, n))).alias("word"))
        for n in range(1, LONGEST_RUN + 1)]
    every = runs[0]
    for more in runs[1:]:
        every = every.unionByName(more)
    counted = every.groupBy("word", "lang").agg(F.sum("n").alias("n"))
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    # The sample is bounded, and with it both tables of frequencies.
    known, of_words = _frequencies(words, languages)
    shorter, of_runs = _frequencies(counted, languages)
    words.unpersist()
    table = np.concatenate([np.zeros((1, len(languages))), of_words, of_runs])
    return Model(languages, {w: 1 + k for k, w in enumerate(known)},
                 {r: 1 + len(known) + k for k, r in enumerate(shorter)}, table)


def _run(text, n: int, start):
    return F.substring(text, start, F.lit(n))


def _frequencies(counts: DataFrame, languages: list[str]) -> tuple[list[str], np.ndarray]:
    if not languages:
        return [], np.zeros((0, 0))
    wide = counts.groupBy("word").pivot("lang", languages).agg(F.sum("n"))
    total = sum((F.coalesce(F.col(f"`{x}`"), F.lit(0)) for x in languages), F.lit(0))
    table = wide.where(total >= LEAST_COUNT).toArrow()
    found = np.column_stack([np.nan_to_num(table.column(1 + k).to_numpy().astype(float))
                             for k in range(len(languages))]) + 0.5
    # Runs of each length, and words, are frequencies among their own kind.
    keys = table.column(0).to_pylist()
    length = np.array([len(k) for k in keys], np.int64)
    for n in np.unique(length):
        found[length == n] /= found[length == n].sum(axis=0)
    found = np.log(found)
    return keys, found - found.mean(axis=1, keepdims=True)


class _Scores(dict):
    """Row of `table()` with the scores of a word by its UTF-8 bytes; row 0 is for words without letters.

    A new word only notes the rows of the model that it is made of; `table`
    adds up all new words at once.
    """

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.scored = np.zeros((1, len(model.languages)))
        self.starts: list[int] = []
        self.rows: list[int] = []
        self.shares: list[float] = []

    def __missing__(self, raw: bytes) -> int:
        parts = _LETTERS.findall(raw.decode().lower())
        at = self[raw] = len(self.scored) + len(self.starts) if parts else 0
        if parts:
            self.starts.append(len(self.rows))
            for part in parts:
                rows = self.known(part)
                self.rows += rows
                self.shares += [1 / len(rows)] * len(rows)
        return at

    def known(self, word: str) -> list[int]:
        """The word's own row, or those of its longest known runs."""
        row = self.model.words.get(word)
        if row is not None:
            return [row]
        marked, runs = f"<{word}>", self.model.runs
        for n in range(min(LONGEST_RUN, len(marked)), 0, -1):
            rows = [r for k in range(len(marked) + 1 - n) if (r := runs.get(marked[k:k + n]))]
            if rows:
                return rows
        return [0]

    def table(self) -> np.ndarray:
        if self.starts:
            parts = self.model.table[self.rows] * np.array(self.shares)[:, None]
            self.scored = np.concatenate([self.scored, np.add.reduceat(parts, self.starts)])
            self.starts, self.rows, self.shares = [], [], []
        return self.scored


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """`id`, `lang_pred` and `score` (the language's share of the probability) of each row.

    Null texts and texts without letters are `und` with score 0.  Equal scores
    go to the language that comes first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select("id", F.col("text").cast("binary").alias("text"))
    languages = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _Scores(shared.value)
        for part in by_bytes(batches, "text", SLICE_BYTES):
            names, shares = [], []
            if len(scores) > REMEMBERED:
                scores = _Scores(shared.value)
            rows = [np.array([*map(scores.__getitem__, (t or b"").split())], np.int64)
                    for t in part.column("text").to_pylist()]
            table = scores.table()
            for at in rows:
                if not at.any() or len(languages) == 1:
                    names.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                total = table[at].sum(axis=0)
                best = int(total.argmax())
                names.append(languages[best])
                shares.append(float(1 / np.exp(total - total[best]).sum()))
            schema = pa.schema([("id", part.schema.field("id").type), ("lang_pred", pa.string()), ("score", pa.float64())])
            yield batch(schema, part.column("id"), names, shares)

    return source.mapInArrow(predict, f"id {source.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document by a model learnt from those that are not held out."""
    rows = docs.select(F.col("doc_id").alias("id"), "text", "lang")
    model = train(rows.where(~held_out(F.col("id"))))
    return identify(rows, model).select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"),
                                        "lang_pred", "score")
