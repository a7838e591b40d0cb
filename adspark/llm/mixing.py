"""Mixing of sources to target weights along a curriculum that changes over training.

Each source has a share of the whole mix and a schedule that says how that
share spreads over training time.  The schedule's integral is the source's
cumulative demand for words; inverting it gives the time at which a document,
met after so many words of its source, is needed.  Documents are then sorted
by that time.  A source that is asked for more words than it has starts over.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adspark.llm.running import running_total
from adspark.session import materialize

MOST_REPEATS = 3


@dataclass(frozen=True)
class Source:
    """A source's words, and the words that the mix takes from it.

    `early` and `late` are its rates at the start and the end of training, in
    any unit; between them the rate changes evenly.
    """

    name: str | None
    size: int
    target: float
    early: float
    late: float


def share_out(sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Targets that add up to all sizes by weight, each at most MOST_REPEATS times its source's size."""
    most = MOST_REPEATS * sizes.astype(float)
    target, open_ = np.zeros(len(sizes)), sizes > 0
    left = float(sizes.sum())
    while open_.any():
        share = left * weights / weights[open_].sum()
        over = open_ & (share > most)
        if not over.any():
            target[open_] = share[open_]
            break
        target[over] = most[over]
        left -= most[over].sum()
        open_ &= ~over
    return target


def plan(sizes: DataFrame) -> list[Source]:
    """Weights 1, 2, 3, repeating, over the sources by name; null comes last.

    Sources of weight 1 keep an even rate, those of weight 2 fade in, and those
    of weight 3 fade out.
    """
    rows = sorted(((r["source"], r["size"]) for r in sizes.collect()), key=lambda r: (r[0] is None, r[0] or ""))
    words = np.array([r[1] for r in rows], np.int64)
    weights = np.arange(len(rows)) % 3 + 1.0
    rates = {1: (1.0, 1.0), 2: (0.5, 1.5), 3: (1.5, 0.5)}
    return [Source(name, int(size), float(target), *rates[int(weight)])
            for (name, size), target, weight in zip(rows, share_out(words, weights), weights)]


def needed_at(demand, early, late):
    """Training time from 0 to 1 at which a share `demand` of a source's words is used up.

    The rate is early + (late - early) * t, so the words used by time t are a
    quadratic in t; this is its inverse, in a form that also holds for an even rate.
    """
    used = demand * (early + late)
    return used / (early + F.sqrt(early * early + (late - early) * used))


# What tells the rows of a table of documents apart, ids that repeat or are null included.
ROW = ["doc_id", "source", "_text", "_copy"]


def _told_apart(docs: DataFrame) -> DataFrame:
    """Add `_copy`, the number of a row among those with its id, source and text; such rows are interchangeable."""
    same = Window.partitionBy("doc_id", "source", "_text").orderBy("_text")
    return docs.withColumn("_copy", F.row_number().over(same))


def mix(docs: DataFrame) -> DataFrame:
    """Every document with how often the mix takes it and when.

    Returns doc_id, source, size (words), source_size, target, repeats, taken
    (words, repeats counted) and `times`, the training time of each repeat,
    besides the rest of ROW.  Rows that share an id are documents of their own.
    The order within a source comes from a hash of the id, so reruns agree.
    Null and empty texts have no words and are never taken.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.size(F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")).cast("long")
    rows = materialize(_told_apart(docs.select("doc_id", "source", words.alias("size"), F.xxhash64("text").alias("_text")))
                       .withColumn("order", F.xxhash64("doc_id")))
    # One row per source: the mix is configured by source, so the list is short.
    sources = plan(rows.groupBy("source").agg(F.sum("size").alias("size")))
    table = pa.table({
        "name": pa.array([s.name for s in sources], pa.string()),
        "source_size": pa.array([s.size for s in sources], pa.int64()),
        "target": pa.array([s.target for s in sources], pa.float64()),
        "early": pa.array([s.early for s in sources], pa.float64()),
        "late": pa.array([s.late for s in sources], pa.float64())})
    before = running_total(rows, "source", ["order", "doc_id", "_text", "_copy"], "size", "before")
    joined = before.join(F.broadcast(docs.sparkSession.createDataFrame(table)), F.col("source").eqNullSafe(F.col("name")))
    # A document is used in a pass when the middle of it comes before the source's target is reached.
    middle = F.col("before") + F.col("size") / 2
    passes = F.floor((F.col("target") - middle) / F.col("source_size")) + 1
    repeats = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(MOST_REPEATS), passes))).otherwise(0)
    chosen = _nearer_to_target(materialize(joined.withColumn("repeats", repeats.cast("int"))))
    demand = F.expr("transform(sequence(1, greatest(repeats, 1)), "
                    "k -> least(1.0D, ((k - 1) * source_size + before + size / 2) / target))")
    return (chosen.withColumn("demand", F.when(F.col("repeats") > 0, demand).otherwise(F.array().cast("array<double>")))
            .select("doc_id", "source", "size", "source_size", "target", "repeats",
                    (F.col("repeats") * F.col("size")).cast("long").alias("taken"),
                    F.transform("demand", lambda d: needed_at(d, F.col("early"), F.col("late"))).alias("times"), "_text", "_copy"))


def _nearer_to_target(chosen: DataFrame) -> DataFrame:
    """Take one document of each source once more or once less where that brings the source nearer to its target.

    Whole documents can miss a small source's target by half a document; the
    one whose size comes closest to what is missing or too much makes up for it.
    """
    gap = F.first("target") - F.sum(F.col("repeats") * F.col("size"))
    gaps = chosen.groupBy("source").agg(gap.alias("gap")).withColumnRenamed("source", "_source")
    # One row per source each.
    rows = chosen.join(F.broadcast(gaps), F.col("source").eqNullSafe(F.col("_source")))
    step = F.when(F.col("gap") > 0, 1).otherwise(-1)
    missed = F.abs(F.col("gap") - step * F.col("size"))
    able = (F.col("size") > 0) & F.when(F.col("gap") > 0, F.col("repeats") < MOST_REPEATS).otherwise(F.col("repeats") > 0)
    best = rows.where(able & (missed < F.abs("gap"))).groupBy("source").agg(
        F.min(F.struct(missed.alias("missed"), "order", *ROW, step.alias("step"))).alias("best"))
    best = best.select(*(F.col(f"best.{name}").alias(f"_best_{name}") for name in ROW), F.col("best.step").alias("_step"))
    here = [F.col(name).eqNullSafe(F.col(f"_best_{name}")) for name in ROW]
    return (chosen.join(F.broadcast(best), here, "left")
            .withColumn("repeats", F.col("repeats") + F.coalesce("_step", F.lit(0)))
            .drop("_step", *(f"_best_{name}" for name in ROW)))


def timed_order(docs: DataFrame, time: str = "training_time") -> DataFrame:
    """The documents as the mix takes them: repeated, with the training time from 0 to 1 of each, and sorted by it.

    A column that already has the name `time` is replaced.
    """
    docs = docs.drop(time)
    chosen = mix(docs).where("repeats > 0").select(*(F.col(name).alias(f"_mixed_{name}") for name in ROW),
                                                   F.explode("times").alias(time))
    here = [F.col(name).eqNullSafe(F.col(f"_mixed_{name}")) for name in ROW]
    return (_told_apart(docs.withColumn("_text", F.xxhash64("text"))).join(chosen, here)
            .orderBy(time, *ROW)
            .drop("_text", "_copy", *(f"_mixed_{name}" for name in ROW)))


def mixed_order(docs: DataFrame) -> DataFrame:
    """`timed_order` with the documents' own columns only."""
    return timed_order(docs, "_time").drop("_time")


def mix_report(docs: DataFrame) -> DataFrame:
    """`mix`, sorted by the first time each document is used; documents that are not taken come last."""
    return (mix(docs).withColumn("first_time", F.get("times", F.lit(0)))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "repeats", "times", "first_time")
            .orderBy(F.col("first_time").asc_nulls_last(), "doc_id"))
