"""Click-probability model trained on the recorded click flag.

Features per impression: campaign, device, impression location, hour of day,
day of week, and the viewer's age band, gender and home location.  The
categorical features are hashed into a fixed-width sparse vector (no
per-value dictionary to collect on the driver) and fed to a logistic
regression, trained with Spark ML on the executors.  Impressions are split
into training and held-out rows by a hash of the event id, so the split is
stable across runs and partitionings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["campaign", "device", "location", "hour", "weekday", "age_band", "gender", "home_location"]

# Width of the hashed feature vector: many times the number of campaigns, so that few share a slot.
HASH_WIDTH = 1 << 20

# Share of impressions held out for evaluation (by event id hash).
HOLDOUT_SHARE = 0.2


def _text(col):
    return F.coalesce(col.cast("string"), F.lit("?"))


def click_features(fact: DataFrame, users: DataFrame) -> DataFrame:
    """One row per impression: event_id, label, holdout flag and the categorical features as text."""
    viewers = users.select("user_id", "age", "gender", F.col("location_id").alias("home_location_id"))
    rows = fact.join(viewers, "user_id", "left")
    bucket = F.pmod(F.xxhash64("event_id"), F.lit(1000))
    return rows.select(
        "event_id",
        F.col("was_clicked").cast("double").alias("label"),
        (bucket < F.lit(int(HOLDOUT_SHARE * 1000))).alias("holdout"),
        _text(F.col("campaign_id")).alias("campaign"),
        _text(F.col("device")).alias("device"),
        _text(F.col("location")).alias("location"),
        _text(F.hour("event_time")).alias("hour"),
        _text(F.dayofweek("event_time")).alias("weekday"),
        _text(F.floor(F.col("age") / 10) * 10).alias("age_band"),
        _text(F.col("gender")).alias("gender"),
        _text(F.col("home_location_id")).alias("home_location"),
    )


def train_click_model(features: DataFrame, reg: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit the hashed-feature logistic regression on the non-held-out rows."""
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=HASH_WIDTH,
                           categoricalCols=FEATURES)
    # Without standardization a rare value, such as a small campaign, is held as close to zero as a common one;
    # with it, the few clicks of rare values would be learnt by heart.
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter,
                            elasticNetParam=0.0, standardization=False)
    # Each partition sends HASH_WIDTH sums in every iteration, so there are no more partitions than cores.
    cores = features.sparkSession.sparkContext.defaultParallelism
    return Pipeline(stages=[hasher, lr]).fit(features.where(~F.col("holdout")).coalesce(cores))


def click_probability_model(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Every impression with its modelled click probability.

    Columns: event_id, holdout (true for evaluation rows), was_clicked and
    click_probability.
    """
    features = click_features(fact, users)
    model = train_click_model(features)
    scored = model.transform(features)
    return scored.select(
        "event_id", "holdout", (F.col("label") > 0).alias("was_clicked"),
        vector_to_array(F.col("probability"))[1].alias("click_probability"),
    )
