"""How the click model is trained."""

from pyspark.sql import functions as F

from adspark.operators import click_model


def test_training_has_no_more_partitions_than_cores(spark, monkeypatch):
    trained = []
    monkeypatch.setattr(click_model.Pipeline, "fit", lambda self, rows: trained.append(rows))
    cores = spark.sparkContext.defaultParallelism
    click_model.train_click_model(spark.range(100).repartition(4 * cores).select("id", F.lit(False).alias("holdout")))
    assert trained[0].rdd.getNumPartitions() == cores and trained[0].count() == 100
