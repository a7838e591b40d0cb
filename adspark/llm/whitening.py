"""Whitening of embeddings into uncorrelated components of unit variance.

Vectors hold whole numbers (quantised embeddings), so that equal ones can be
told and sums are exact.  Identical vectors are grouped first; the covariance
is a weighted product of centred matrices over the distinct ones, which count
once or as often as they occur.  Each distinct vector is whitened once and
joined back to the rows that hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.frequent_keys import join_counted
from adspark.session import materialize, shuffle_partitions

COMPONENTS = 16
_LARGEST = 2 ** 63 - 1


def usable(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is not null or empty and has neither null nor non-finite entries."""
    finite = F.forall(vector_col, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    return rows.where(finite & (F.size(vector_col) > 0))


def _matrix(part: pa.RecordBatch, column: str) -> np.ndarray:
    return part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """The sum of `measure` over all batches, None without rows.

    Every task adds up its own batches and a second stage adds up the tasks,
    so the driver receives about as many arrays as the root of the tasks.
    """
    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.dtype.char + "," + ",".join(map(str, total.shape))],
                                              "data": [total.tobytes()]})

    def read(kind: str, data: bytes) -> np.ndarray:
        dtype, *shape = kind.split(",")
        return np.frombuffer(data, dtype).reshape([int(n) for n in shape])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(measure(part) for part in batches if part.num_rows)

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(read(row["total"], row["data"]) for part in batches for row in part.to_pylist())

    schema = "total string, data binary"
    few = isqrt(shuffle_partitions(rows.sparkSession)) + 1
    totals = rows.mapInArrow(first, schema).repartition(few).mapInArrow(second, schema).collect()
    return sum(read(r["total"], bytes(r["data"])).astype(object if r["total"][0] in "lq" else float)
               for r in totals) if totals else None


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """`x` of each distinct vector, its number of `copies`, and a 128-bit key in two halves."""
    return with_key(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")))


def with_key(rows: DataFrame) -> DataFrame:
    return rows.withColumns({f"_key{seed}": F.xxhash64(F.lit(seed), "x") for seed in (1, 2)})


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "x", components: int = COMPONENTS,
           weights: str = "one") -> DataFrame:
    """Each row's vector in its first `components` whitened components.

    `weights` is "one" when a distinct vector counts once for the mean and the
    covariance, "count" when it counts as often as it occurs.  Returned per
    row: the id; n, the sum of all weights; deviation, the exact squared
    distance from the mean times n squared (null beyond a long); whitened, an
    array by component; explained, each component's share of all variance; and
    identity_error, how far the covariance of all whitened vectors is from the
    identity at most.

    Entries are whole numbers below 2**31 in size.  Rows with unusable vectors
    (see `usable`) are left out, and so are vectors of another length than the
    most common one (of equally common ones, the longest).  Repeated ids are
    each returned.  Components without variance are left out, so a table of one
    distinct vector has none.
    """
    if weights not in ("one", "count"):
        raise ValueError(f"weights are 'one' or 'count', not {weights!r}")
    rows = usable(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("x")), "x")
    distinct = materialize(distinct_vectors(rows))
    common = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows")).orderBy(
        F.desc("rows"), F.desc("length")).first()
    distinct = distinct.where(F.size("x") == (common["length"] if common else 0))
    by_count = weights == "count"

    def weight(part: pa.RecordBatch) -> np.ndarray:
        copies = part.column("copies").to_numpy(zero_copy_only=False)
        return copies if by_count else np.ones_like(copies)

    def moments(part: pa.RecordBatch) -> np.ndarray:
        w = weight(part)
        return np.concatenate([[w.sum()], w @ _matrix(part, "x")])

    sums = _summed(distinct, moments)
    n, totals = (1, np.zeros(0, object)) if sums is None else (int(sums[0]), sums[1:])
    # The mean in two parts, so that centred entries are exact before the last subtraction.
    whole = np.array([int(s) // n for s in totals], np.int64)
    rest = np.array([int(s) % n / n for s in totals])

    def centred(part: pa.RecordBatch) -> np.ndarray:
        return (_matrix(part, "x") - whole) - rest

    def product(part: pa.RecordBatch) -> np.ndarray:
        c = centred(part)
        return (c * weight(part)[:, None]).T @ c

    covariance = np.zeros((0, 0)) if sums is None else _summed(distinct, product).astype(float) / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    kept = int(np.count_nonzero(values[:components] > max(values, default=0) * len(values) * 2.0 ** -50))
    scaled = axes[:, :kept] / np.sqrt(values[:kept])
    explained = (values[:kept] / max(np.trace(covariance), 1e-300)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                white = pa.array((centred(part) @ scaled).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_key1"), part.column("_key2"), part.column("copies"),
                     pa.array(_deviations(_matrix(part, "x"), n, totals), pa.int64()), white],
                    ["_key1", "_key2", "copies", "deviation", "whitened"])

    white = materialize(distinct.mapInArrow(
        project, "_key1 bigint, _key2 bigint, copies bigint, deviation bigint, whitened array<double>"))

    def identity(part: pa.RecordBatch) -> np.ndarray:
        # A column of ones adds the components' sums to their products.
        w = np.column_stack([_matrix(part, "whitened"), np.ones(part.num_rows)])
        return (w * weight(part)[:, None]).T @ w

    error = None
    if kept:
        products = _summed(white, identity).astype(float) / n
        error = float(np.abs(products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1]) - np.eye(kept)).max())
    keyed = with_key(rows).select("id", "_key1", "_key2")
    return join_counted(keyed, white, ["_key1", "_key2"], "copies").select(
        F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def _deviations(x: np.ndarray, n: int, totals: np.ndarray) -> list[int | None]:
    """The exact sum of (n * x - totals) squared for each row."""
    if n * int(np.abs(x).max()) + max(map(abs, totals)) < _LARGEST:
        away = n * x - totals.astype(np.int64)
        if int(np.abs(away).max()) ** 2 * x.shape[1] < _LARGEST:
            return (away * away).sum(axis=1).tolist()
    exact = (sum((n * v - s) ** 2 for v, s in zip(row, totals)) for row in x.tolist())
    return [value if value <= _LARGEST else None for value in exact]


def component_rows(whitened: DataFrame, id_col: str = "vec_id") -> DataFrame:
    """The result of `whiten` with one row for each vector and component, numbered from 1."""
    return whitened.select(id_col, "n", "deviation", "identity_error", F.posexplode(
        F.arrays_zip("whitened", "explained")).alias("place", "c")).select(
        id_col, (F.col("place") + 1).alias("component"), "n", "deviation", F.col("c.whitened").alias("whitened"),
        F.col("c.explained").alias("explained"), "identity_error")
