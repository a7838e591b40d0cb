"""Toxicity by a chain of linear classifiers.

The chain predicts one category after another.  Each model sees the text and
the probabilities of the earlier categories; while it is trained these are
out-of-fold, so they are as uncertain as those of new documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.batches import batch, by_bytes
from adspark.llm.samples import chosen

# Labelled documents that the models learn from, about; chosen by a hash of their id.
TRAINING_DOCUMENTS = 8_000
FOLDS = 3
# Features a model uses: those whose presence differs most between its two classes.
SELECTED = 400
RIDGE = 1.0
# Word beginnings let the models recognise inflected forms that they never saw.
BEGINNINGS = (4, 6)
REJECT_AT = 0.5
SLICE_BYTES = 4 << 20
# Words a task remembers the features of at a time.
REMEMBERED = 300_000

_LETTERS = re.compile(r"[^\W\d_]+")


def word_features(raw: bytes) -> list[int]:
    """Checksums of the words in a stretch without white space, and of their beginnings."""
    words = _LETTERS.findall(raw.decode().lower())
    return [crc32(f.encode()) for w in words for f in (w, *(f"^{w[:n]}" for n in BEGINNINGS))]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Linear:
    """A logistic model: weights of features by checksum, of earlier probabilities, and an intercept."""

    weights: dict[int, float]
    earlier: np.ndarray
    intercept: float

    def probability(self, features: set[int], earlier: list[float]) -> float:
        known = sum(self.weights[f] for f in features if f in self.weights)
        return float(_sigmoid(np.array(known + self.intercept + float(self.earlier @ np.array(earlier)))))


def fit(features: list[np.ndarray], earlier: np.ndarray, target: np.ndarray) -> Linear:
    """Ridge logistic regression by Newton's method on the most telling features."""
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    keys, column = np.unique(np.concatenate([*features, np.zeros(0, np.int64)]), return_inverse=True)
    ones, zeros = max(1, target.sum()), max(1, (1 - target).sum())
    with_one = np.bincount(column, weights=target[row], minlength=len(keys))
    with_any = np.bincount(column, minlength=len(keys))
    share = (with_any + 1) / (len(target) + 2)
    telling = np.abs(with_one / ones - (with_any - with_one) / zeros) / np.sqrt(share * (1 - share))
    chosen = np.sort(np.argsort(-telling, kind="stable")[:SELECTED])
    place = np.full(len(keys), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    x = np.zeros((len(target), len(chosen) + earlier.shape[1] + 1))
    x[row[used], place[column[used]]] = 1
    x[:, len(chosen):-1] = earlier
    x[:, -1] = 1
    penalty = np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (target - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return Linear(dict(zip(keys[chosen].tolist(), w.tolist())), w[len(chosen):-1], float(w[-1]))


def fit_chain(features: list[np.ndarray], labels: np.ndarray, folds: np.ndarray) -> list[Linear]:
    """One model per column of `labels`, in order; earlier probabilities come from models that did not see the row."""
    earlier, models = np.zeros((len(features), 0)), []
    for n in range(labels.shape[1]):
        models.append(fit(features, earlier, labels[:, n]))
        if n + 1 < labels.shape[1]:
            unseen = np.zeros(len(features))
            for fold in range(FOLDS):
                own = np.flatnonzero(folds == fold)
                others = np.flatnonzero(folds != fold)
                model = fit([features[k] for k in others], earlier[others], labels[others, n])
                unseen[own] = [model.probability(set(features[k].tolist()), earlier[k]) for k in own]
            earlier = np.column_stack([earlier, unseen])
    return models


def train(docs: DataFrame, labels: DataFrame, categories: list[str]) -> list[Linear]:
    """Fit the chain on a bounded sample of labelled documents; no models when nothing is labelled.

    `docs` has `id` and `text`, `labels` has `id` and a 0/1 column for each
    category.  Rows without one of the labels are left out.
    """
    labelled = labels.select("id", *[F.col(c).cast("double") for c in categories]).dropna()
    picked = labelled.where(chosen("id", TRAINING_DOCUMENTS, labelled.count()))
    # The sample's size is bounded, so its ids and labels are small enough to send to every task.
    sample = docs.select("id", F.col("text").cast("binary").alias("text")).join(F.broadcast(picked), "id")
    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).alias("fold")
    found = pa.list_(pa.int64())

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", SLICE_BYTES):
            features = [np.unique(np.array([f for w in set((t or b"").split()) for f in word_features(w)], np.int64))
                        for t in part.column("text").to_pylist()]
            schema = pa.schema([*list(part.schema)[1:], ("features", found)])
            yield batch(schema, *part.columns[1:], features)

    shape = ", ".join(f"`{c}` double" for c in categories)
    rows = sample.select("text", "id", fold, *categories).mapInArrow(
        featurize, f"id {docs.schema['id'].dataType.simpleString()}, fold long, {shape}, features array<long>").toArrow()
    if not rows.num_rows:
        return []
    rows = rows.sort_by("id")
    lists = rows.column("features").combine_chunks()
    features = np.split(lists.flatten().to_numpy(), lists.offsets.to_numpy()[1:-1] - lists.offsets[0].as_py())
    values = np.column_stack([rows.column(c).to_numpy() for c in categories])
    return fit_chain(features, values, rows.column("fold").to_numpy())


class _Known(dict):
    """The features of a word that any model uses, by the word's UTF-8 bytes."""

    def __init__(self, used: set[int]):
        super().__init__()
        self.used = used

    def __missing__(self, raw: bytes) -> tuple:
        found = self[raw] = tuple(f for f in word_features(raw) if f in self.used)
        return found


def _predictor(models: list[Linear]):
    """A function that gives many texts' probabilities, one list per text."""
    used = {f for m in models for f in m.weights}
    known = _Known(used)

    def predict(texts: list[bytes | None]) -> list[list[float]]:
        if len(known) > REMEMBERED:
            known.clear()
        rows = []
        for text in texts:
            features, found = set().union(*map(known.__getitem__, (text or b"").split())), []
            for model in models:
                found.append(model.probability(features, found))
            rows.append(found)
        return rows

    return predict


def score(docs: DataFrame, models: list[Linear], categories: list[str]) -> DataFrame:
    """`id` and the probability `p_<category>` of each category."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _predictor(models)
        for part in by_bytes(batches, "text", SLICE_BYTES):
            schema = pa.schema([part.schema.field("id"), *[(f"p_{c}", pa.float64()) for c in categories]])
            yield batch(schema, part.column("id"), *map(list, zip(*of(part.column("text").to_pylist()))))

    shape = ", ".join(f"`p_{c}` double" for c in categories)
    source = docs.select("id", F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(predict, f"id {docs.schema['id'].dataType.simpleString()}, {shape}")


CATEGORIES = ["low_quality", "toxic"]


def _train_on(docs: DataFrame, labels: DataFrame) -> list[Linear]:
    known = labels.select(F.col("doc_id").alias("id"), (1 - F.col("quality")).alias("low_quality"), "toxic")
    return train(docs.select(F.col("doc_id").alias("id"), "text"), known, CATEGORIES)


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, p_low_quality, p_toxic and whether it is rejected as toxic.

    `labels` has doc_id, quality and toxic (0 or 1).  Null and empty texts are
    judged by the absence of words.  Without any labels nothing is rejected
    and the probabilities are null.
    """
    texts, models = docs.select(F.col("doc_id").alias("id"), "text"), _train_on(docs, labels)
    if models:
        scored = score(texts, models, CATEGORIES)
    else:
        scored = texts.select("id", *[F.lit(None).cast("double").alias(f"p_{c}") for c in CATEGORIES])
    return scored.select(F.col("id").alias("doc_id"), "p_low_quality", "p_toxic",
                         F.coalesce(F.col("p_toxic") >= REJECT_AT, F.lit(False)).alias("rejected"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, with all their columns; their texts are judged where they are read."""
    models = _train_on(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _predictor(models)
        for part in by_bytes(batches, "text", SLICE_BYTES):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            yield part.filter(pa.array([p[-1] < REJECT_AT for p in of(texts)]))

    return docs.mapInArrow(keep, docs.schema) if models else docs
