"""Shards of near equal size by longest-processing-time scheduling.

Groups of documents that must stay together are taken by size, largest first,
and each goes to the shard with the least load, kept on a heap.  Groups that
are small beside the whole are first gathered into parcels by the same rule,
in many tasks, so that the final scheduling handles a bounded number of items
however many groups there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.batches import batch
from adspark.llm.running import running_total
from adspark.session import materialize, shuffle_partitions

# A group of more than 1 / PARCELS of all bytes is scheduled by itself; the others share parcels of about that size.
PARCELS = 10_000


def least_loaded(sizes: np.ndarray, bins: int) -> np.ndarray:
    """Bin of each item when items go by falling size to the least-loaded bin; ties go to the lower number."""
    heap = [(0, b) for b in range(bins)]
    chosen = np.empty(len(sizes), np.int64)
    for k in np.argsort(-sizes, kind="stable").tolist():
        load, b = heap[0]
        chosen[k] = b
        heapq.heapreplace(heap, (load + int(sizes[k]), b))
    return chosen


def assign_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Add `shard` to stored groups with a binary `key` and a `size`."""
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = total // PARCELS + 1
    schema = pa.schema([("key", pa.binary()), ("size", pa.int64()), ("parcel", pa.int64())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            rows = pa.Table.from_batches(held).sort_by([("size", "descending"), ("key", "ascending")])
            sizes = rows.column("size").to_numpy()
            parcels = least_loaded(sizes, max(1, int(sizes.sum()) // large))
            parcels += TaskContext.get().partitionId() << 32
            for part in rows.append_column("parcel", pa.array(parcels)).to_batches(max_chunksize=50_000):
                yield batch(schema, *part.columns)

    small = materialize(groups.where(F.col("size") < large).select("key", "size")
                        .repartition(shuffle_partitions(groups.sparkSession), "key")
                        .mapInArrow(gather, "key binary, size long, parcel long"))
    # At most PARCELS large groups, and about as many parcels: a bounded table.
    alone = groups.where(F.col("size") >= large).select("key", "size", F.lit(None).cast("long").alias("parcel"))
    parcels = small.groupBy("parcel").agg(F.sum("size").alias("size")).select(
        F.lit(None).cast("binary").alias("key"), "size", "parcel")
    items = alone.unionByName(parcels).toArrow().sort_by(
        [("size", "descending"), ("key", "ascending"), ("parcel", "ascending")])
    shard = least_loaded(items.column("size").to_numpy().astype(np.int64), shards)
    placed = groups.sparkSession.createDataFrame(
        items.drop_columns("size").append_column("shard", pa.array(shard.astype(np.int32))))
    by_parcel = small.join(F.broadcast(placed.where("parcel is not null").select("parcel", "shard")), "parcel")
    return by_parcel.select("key", "shard").unionByName(placed.where("parcel is null").select("key", "shard"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every document's shard, with near equal bytes in each; equal texts share a shard.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, law, shard, slot
    (numbered from 0 in each shard, by doc_id) and grown_shard (null: this law
    deals anew when the number of shards changes).  Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("key")))
    groups = materialize(rows.groupBy("key").agg(F.sum("size").alias("size")))
    placed = rows.join(assign_groups(groups, shards), "key").drop("key").withColumn("one", F.lit(1).cast("long"))
    numbered = running_total(placed, "shard", ["doc_id"], "one", "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                           F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
