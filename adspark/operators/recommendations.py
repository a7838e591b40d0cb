"""Campaigns that a user is likely to click next, learned from all users' impressions and clicks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.functions.metrics import count_true
from adspark.operators.ids import number_rows
from adspark.operators.ranking import top_k
from adspark.session import shuffle_partitions

# Impressions that each campaign's click rate is smoothed with, at the rate of all campaigns.
PRIOR_IMPRESSIONS = 100
# A click says much more about a user's taste than an impression without one.
CLICK_WEIGHT = 20
# Users whose scores a task holds at a time.
SCORED_USERS = 256


def _blocks(factors: DataFrame, name: str) -> DataFrame:
    """Factors packed into blocks: the ids as `name` and their vectors as `name`_factors, both as bytes."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"ids": [frame["id"].to_numpy(np.int32).tobytes()],
                                    "vectors": [np.stack(frame["features"]).astype(np.float32).tobytes()]})

    return factors.mapInPandas(pack, "ids binary, vectors binary").toDF(name, f"{name}_factors")


def best_by_factors(viewers: DataFrame, campaigns: DataFrame, k: int) -> DataFrame:
    """The k campaigns of the highest product with each viewer's factors: viewer and recommendations, best first.

    Both inputs have the columns id and features.  Every viewer is compared with
    every campaign, but a task keeps only the best k so far of its viewers, so
    what moves grows with the viewers and not with the pairs.  Campaigns with
    long vectors come first: once a viewer's k-th score exceeds what the vectors
    of a block can reach, the block is skipped for this viewer.
    """
    def best(pairs: Iterator) -> Iterator[tuple[int, int, float]]:
        found = {}
        for ids, vectors, campaign_ids, campaign_vectors in pairs:
            ids, others = np.frombuffer(ids, np.int32), np.frombuffer(campaign_ids, np.int32)
            own = np.frombuffer(vectors, np.float32).reshape(len(ids), -1)
            theirs = np.frombuffer(campaign_vectors, np.float32).reshape(len(others), -1)
            _, scores, chosen = found.setdefault(int(ids[0]), (
                ids, np.full((len(ids), k), -np.inf, np.float32), np.zeros((len(ids), k), np.int32)))
            # A little more than the product of the lengths, for rounding.
            reach = np.linalg.norm(own, axis=1) * np.linalg.norm(theirs, axis=1).max() * 1.001
            open_rows = np.flatnonzero(reach >= scores.min(axis=1))
            for start in range(0, len(open_rows), SCORED_USERS):
                rows = open_rows[start:start + SCORED_USERS]
                products = own[rows] @ theirs.T
                gains = products.max(axis=1) > scores[rows].min(axis=1)
                rows, products = rows[gains], np.hstack([scores[rows[gains]], products[gains]])
                top = np.argpartition(-products, k - 1, axis=1)[:, :k]
                names = np.where(top < k, np.take_along_axis(chosen[rows], np.minimum(top, k - 1), axis=1),
                                 others[np.maximum(top - k, 0)])
                scores[rows], chosen[rows] = np.take_along_axis(products, top, axis=1), names
        for ids, scores, chosen in found.values():
            for row, at in zip(*np.nonzero(scores > -np.inf)):
                yield int(ids[row]), int(chosen[row, at]), float(scores[row, at])

    spread = viewers.repartition(shuffle_partitions(viewers.sparkSession), "id")
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    pairs = _blocks(spread, "viewer").crossJoin(F.broadcast(_blocks(campaigns.orderBy(length.desc()), "campaign")))
    # Rows of this size go to Python a few at a time through an RDD; an Arrow batch would hold thousands.
    scored = viewers.sparkSession.createDataFrame(pairs.rdd.mapPartitions(best), "viewer int, campaign_id int, rating float")
    ranked = F.sort_array(F.collect_list(F.struct("rating", (-F.col("campaign_id")).alias("last"))), asc=False)
    return scored.groupBy("viewer").agg(F.transform(F.slice(ranked, 1, k), lambda r: F.struct(
        (-r["last"]).alias("campaign_id"), r["rating"].alias("rating"))).alias("recommendations"))


def recommend_campaigns(fact: DataFrame, users: DataFrame, k: int = 5, rank: int = 16) -> DataFrame:
    """k campaigns for each loaded user, the best first: user_id, place, campaign_id and score.

    Users who clicked get the campaigns that users with similar clicks went
    for, by a factorisation of users and campaigns.  All others get the
    campaigns with the highest click rates.  Fewer than k campaigns are
    recommended when fewer had impressions.
    """
    pairs = fact.groupBy("user_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("impressions"), count_true(F.col("was_clicked")).alias("clicks"))
    clickers = number_rows(pairs.where("clicks > 0").select("user_id").distinct(), ["user_id"], "viewer")
    # A positive rating stands for liking and a negative one for not liking, each the surer the larger it is.
    rating = F.when(F.col("clicks") > 0, F.col("clicks") * CLICK_WEIGHT).otherwise(-F.col("impressions"))
    rated = pairs.join(clickers, "user_id").select("viewer", "campaign_id", rating.cast("float").alias("rating"))

    totals = fact.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"), count_true(F.col("was_clicked")).alias("c"))
    overall = totals.agg(F.coalesce(F.sum("c") / F.sum("n"), F.lit(0.0))).first()[0]
    rate = ((F.col("c") + overall * PRIOR_IMPRESSIONS) / (F.col("n") + PRIOR_IMPRESSIONS)).cast("float").alias("score")
    # k rows, the same for every user without clicks.
    popular = top_k(totals.select("campaign_id", rate), [F.desc("score"), F.asc("campaign_id")], k).collect()
    usual = F.array(*[F.struct(F.lit(r["campaign_id"]).alias("campaign_id"), F.lit(r["score"]).cast("float").alias("rating"))
                      for r in popular]).cast("array<struct<campaign_id:int,rating:float>>")
    if clickers.isEmpty():
        chosen = users.select("user_id", usual.alias("best"))
    else:
        model = ALS(rank=rank, maxIter=8, regParam=0.1, implicitPrefs=True, alpha=1.0, seed=1, userCol="viewer",
                    itemCol="campaign_id", ratingCol="rating", checkpointInterval=-1).fit(rated)
        own = best_by_factors(model.userFactors, model.itemFactors, k).join(clickers, "viewer").select("user_id", "recommendations")
        chosen = users.select("user_id").join(own, "user_id", "left").select(
            "user_id", F.coalesce("recommendations", usual).alias("best"))
    return chosen.select("user_id", F.posexplode("best").alias("at", "b")).select(
        "user_id", (F.col("at") + 1).alias("place"), "b.campaign_id", F.col("b.rating").cast("double").alias("score"))
