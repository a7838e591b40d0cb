"""Readers for the raw deliveries.

Each delivery may arrive as Parquet (the default) or as CSV files, each with a
header line.  In CSV an empty field is null and a quoted empty field is empty
text; quoted text may hold commas, line breaks and doubled quotes, and white
space at the edges belongs to the value.  A CSV file is read by one task, so
large deliveries should come in many files.
The impression log binds its twenty columns by position and ignores the
header names; profile and catalog deliveries bind by header name and ignore
extra columns.  Values that do not fit the declared type become null instead
of failing the read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark import schemas
from adspark.functions.text import parse_click_time, strip_edges

_TARGETING_FRAGMENTS = ("targeting_age", "targeting_interest", "targeting_country")


def _typed(col: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return col.cast("string")
    return col.try_cast(data_type)


def _csv(spark: SparkSession) -> DataFrameReader:
    # Empty fields are read as this text, which no value equals, so that they differ from quoted empty ones.
    return spark.read.options(header=True, escape='"', multiLine=True, nullValue=uuid.uuid4().hex)


def _load(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        reader = _csv(spark)
        if schema is not None:
            reader = reader.schema(schema).option("enforceSchema", True)
        return reader.csv(path)
    raise ValueError(f"unsupported format: {fmt}")


def type_event_rows(df: DataFrame) -> DataFrame:
    """Bind twenty delivered columns by position and type them as the impression log.

    The click time text becomes a timestamp ('yyyy-MM-dd HH:mm:ss'; anything
    else is null), the three spilled targeting fragments lose edge white
    space and was_clicked stays text.
    """
    raw_fields = schemas.AD_EVENT_LOG_RAW.fields
    if len(df.columns) < len(raw_fields):
        raise ValueError(f"impression delivery has {len(df.columns)} columns, expected {len(raw_fields)}")
    cols = []
    for position, field in enumerate(raw_fields):
        source = F.col(f"`{df.columns[position]}`")
        if field.name == "click_timestamp":
            value = parse_click_time(source.cast("string"))
        elif field.name in _TARGETING_FRAGMENTS:
            value = strip_edges(source.cast("string"))
        else:
            value = _typed(source, field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def read_ad_event_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an impression delivery with its fixed twenty-column schema.

    Columns are bound by position, whatever the header calls them (see
    `type_event_rows`).  Every input row is kept, repeats included.
    """
    raw_fields = schemas.AD_EVENT_LOG_RAW.fields
    if fmt == "csv":
        strings = T.StructType([T.StructField(f.name, T.StringType()) for f in raw_fields])
        df = _load(spark, path, fmt, strings)
    else:
        df = _load(spark, path, fmt, None)
    return type_event_rows(df)


def read_ad_event_log_text(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The impression delivery bound by position with its delivered values untouched.

    Same twenty columns as `read_ad_event_log`, but click_timestamp stays text
    and the targeting fragments keep their white space, for checks that
    compare rows exactly as delivered.
    """
    raw_fields = schemas.AD_EVENT_LOG_RAW.fields
    if fmt == "csv":
        df = _load(spark, path, fmt, T.StructType([T.StructField(f.name, T.StringType()) for f in raw_fields]))
    else:
        df = _load(spark, path, fmt, None)
    return bind_event_rows(df)


def bind_event_rows(df: DataFrame) -> DataFrame:
    """Bind twenty delivered columns by position, their values untouched."""
    raw_fields = schemas.AD_EVENT_LOG_RAW.fields
    if len(df.columns) < len(raw_fields):
        raise ValueError(f"impression delivery has {len(df.columns)} columns, expected {len(raw_fields)}")
    return df.select(*[_typed(F.col(f"`{df.columns[i]}`"), f.dataType).alias(f.name)
                       for i, f in enumerate(raw_fields)])


def _read_by_name(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    if fmt == "csv":
        # Every column is read as text so that a bad value is nulled by try_cast.
        df = _csv(spark).csv(path)
    else:
        df = _load(spark, path, fmt, None)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"delivery lacks columns {missing}")
    return df.select(*[_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])


def read_user_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a user profile delivery by header name: user_id, age, gender, location, interests, signup_date."""
    return _read_by_name(spark, path, fmt, schemas.USER_PROFILES)


def read_user_profile_updates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a later profile delivery; as read_user_profiles plus received_at."""
    return _read_by_name(spark, path, fmt, schemas.USER_PROFILE_UPDATES)


def read_campaign_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a campaign catalog delivery by header name with its declared types."""
    return _read_by_name(spark, path, fmt, schemas.CAMPAIGN_CATALOG)
