"""The relational model built from one set of raw deliveries.

`RelationalModel` wires the operators together and memoises each table, so a
job that needs several tables builds each one once.  Tables are lazy plans;
only id numbering and, on request, the classified impression rows are
materialised (checkpointed to the cluster's checkpoint folder when one is
configured).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.operators import dimensions as dims
from adspark.operators import events as ev
from adspark.session import materialize
from adspark.sources.readers import (
    read_ad_event_log_text,
    read_campaign_catalog,
    read_user_profile_updates,
    read_user_profiles,
)

# File names of the deliveries inside a delivery folder.
EVENT_LOG = "ad_event_log.parquet"
EVENT_BACKFILL = "ad_event_backfill.parquet"
USER_PROFILES = "user_profiles.parquet"
USER_PROFILE_UPDATES = "user_profile_updates.parquet"
CAMPAIGN_CATALOG = "campaign_catalog.parquet"


@dataclass(frozen=True)
class Deliveries:
    """Paths of one set of raw deliveries."""

    events: str
    profiles: str
    catalog: str
    backfill: str | None = None
    profile_updates: str | None = None
    fmt: str = "parquet"

    @staticmethod
    def in_folder(folder: str) -> "Deliveries":
        base = folder.rstrip("/")
        return Deliveries(f"{base}/{EVENT_LOG}", f"{base}/{USER_PROFILES}", f"{base}/{CAMPAIGN_CATALOG}",
                          f"{base}/{EVENT_BACKFILL}", f"{base}/{USER_PROFILE_UPDATES}")


class RelationalModel:
    """Dimensions, bridges, fact and rejections of one load."""

    def __init__(self, events: DataFrame, profiles: DataFrame, catalog: DataFrame,
                 materialize_events: bool = False):
        self.raw_events = events
        self.raw_profiles = profiles
        self.raw_catalog = catalog
        self._materialize_events = materialize_events

    @staticmethod
    def read(spark: SparkSession, deliveries: Deliveries, materialize_events: bool = False) -> "RelationalModel":
        return RelationalModel(
            read_ad_event_log_text(spark, deliveries.events, deliveries.fmt),
            read_user_profiles(spark, deliveries.profiles, deliveries.fmt),
            read_campaign_catalog(spark, deliveries.catalog, deliveries.fmt),
            materialize_events,
        )

    @cached_property
    def names(self) -> DataFrame:
        return dims.name_dimensions(self.raw_events, self.raw_profiles, self.raw_catalog)

    @cached_property
    def advertisers(self) -> DataFrame:
        return dims.pick_dimension(self.names, "advertiser", "advertiser_id", "advertiser_name")

    @cached_property
    def locations(self) -> DataFrame:
        return dims.pick_dimension(self.names, "location", "location_id", "location_name")

    @cached_property
    def interests(self) -> DataFrame:
        return dims.pick_dimension(self.names, "interest", "interest_id", "interest_name")

    @cached_property
    def campaign_rows(self) -> DataFrame:
        return dims.campaign_rows(self.raw_catalog, self.advertisers, self.locations)

    @cached_property
    def campaigns(self) -> DataFrame:
        return dims.campaign_dimension(self.campaign_rows)

    @cached_property
    def users(self) -> DataFrame:
        # Shared by the fact's user check, the interest bridge and audience reports.
        return materialize(dims.user_dimension(self.raw_profiles, self.locations))

    @cached_property
    def user_interests(self) -> DataFrame:
        return dims.user_interest_bridge(self.raw_profiles, self.users, self.interests)

    @cached_property
    def campaign_interests(self) -> DataFrame:
        return dims.campaign_interest_bridge(self.campaign_rows, self.interests)

    @cached_property
    def classified_events(self) -> DataFrame:
        classified = ev.classify_events(self.raw_events, self.campaigns, self.users)
        return materialize(ev.used_columns(classified)) if self._materialize_events else classified

    @cached_property
    def fact(self) -> DataFrame:
        return ev.fact_rows(self.classified_events)

    @cached_property
    def rejected(self) -> DataFrame:
        return ev.rejected_rows(self.classified_events)

    def classify(self, events: DataFrame) -> DataFrame:
        """Apply the fact rules to another impression delivery with this model's campaigns and users."""
        return ev.classify_events(events, self.campaigns, self.users)

    def tables(self) -> dict[str, DataFrame]:
        """The eight relational tables plus the rejected events, by table name."""
        return {
            "advertisers": self.advertisers,
            "locations": self.locations,
            "interests": self.interests,
            "campaigns": self.campaigns,
            "users": self.users,
            "user_interests": self.user_interests,
            "campaign_interests": self.campaign_interests,
            "ad_events": self.fact,
            "rejected_ad_events": self.rejected,
        }


_LOADED: dict = {}


def _fingerprint(spark: SparkSession, deliveries: Deliveries) -> tuple:
    """Length and modification time of each delivery, so a changed delivery is never served stale.

    A folder's own time need not change when a file inside it does, so Spark
    lists its files and combines their names, lengths and times.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marks = []
    for path in (deliveries.events, deliveries.profiles, deliveries.catalog):
        p = jvm.org.apache.hadoop.fs.Path(path)
        status = p.getFileSystem(conf).getFileStatus(p)
        if status.isDirectory():
            files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            marks.append((path, *files.agg(F.count(F.lit(1)), F.bit_xor(
                F.xxhash64("path", "length", "modificationTime"))).first()))
        else:
            marks.append((path, status.getLen(), status.getModificationTime()))
    return tuple(marks)


def loaded_model(spark: SparkSession, deliveries: Deliveries) -> RelationalModel:
    """The relational model of a delivery, built once per application and reused by later results.

    The classified impression rows are materialised on first use, so every
    result over the fact scans the stored rows instead of re-running the
    load.  The cache holds the most recent delivery only and is keyed by
    the deliveries' sizes and modification times.
    """
    key = (id(spark.sparkContext), deliveries, _fingerprint(spark, deliveries))
    model = _LOADED.get(key)
    if model is None:
        _LOADED.clear()
        model = RelationalModel.read(spark, deliveries, materialize_events=True)
        _LOADED[key] = model
    return model


def read_profile_updates(spark: SparkSession, deliveries: Deliveries) -> DataFrame:
    return read_user_profile_updates(spark, deliveries.profile_updates, deliveries.fmt)


def read_backfill(spark: SparkSession, deliveries: Deliveries) -> DataFrame:
    return read_ad_event_log_text(spark, deliveries.backfill, deliveries.fmt)
