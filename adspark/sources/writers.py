"""Result writers for reports and query outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark.operators.ids import number_rows
from adspark.sources.tables import _fs


def write_report_csv(df: DataFrame, path: str, order_by: list | None = None, index: bool = True) -> None:
    """Write a report as one CSV file at `path`.

    The file has a header and, with `index`, a leading unnamed zero-based row
    index in `order_by` order; nulls are empty fields.  Reports are small
    (top-k lists and per-campaign rows), so the finished rows are gathered into a
    single writer task; computing and numbering them stays distributed.
    """
    order_by = order_by or df.columns
    if index:
        numbered = number_rows(df, order_by, "_row")
        out = numbered.select((F.col("_row") - 1).cast("long").alias(""), *[F.col(f"`{c}`") for c in df.columns])
        sort_key = [F.col("``")]
    else:
        out, sort_key = df, order_by
    spark = df.sparkSession
    fs, target_path, _ = _fs(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(f"{path} already exists")
    staging = f"{path.rstrip('/')}.parts-{uuid.uuid4().hex}"
    # A shuffle to one partition (not coalesce) keeps the plan feeding the report parallel.
    (out.repartition(1).sortWithinPartitions(*sort_key).write
        .option("header", True).option("nullValue", "").option("emptyValue", "")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        # The report is one file, also where the session splits files by number of rows.
        .option("maxRecordsPerFile", 0)
        .mode("errorifexists").csv(staging))
    fs, staging_path, jvm = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(path)
    if not fs.rename(parts[0], target):
        raise FileExistsError(f"could not place the report at {path}; is the path already taken?")
    fs.delete(staging_path, True)


def write_result_json(df: DataFrame, path: str) -> None:
    """Write a (possibly nested) result as JSON lines, keeping null fields and
    formatting timestamps as yyyy-MM-dd HH:mm:ss."""
    (df.write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .json(path))


def _as_text(field: T.StructField) -> Column:
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampNTZType):
        text = F.left(col.cast("string"), F.lit(19))
    elif isinstance(field.dataType, T.TimestampType):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
        text = F.to_json(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("null"))


def result_lines(df: DataFrame) -> DataFrame:
    """One text column rendering each row as '(v1, v2, ...)', dates in ISO form."""
    return df.select(F.concat(F.lit("("), F.concat_ws(", ", *[_as_text(f) for f in df.schema.fields]),
                              F.lit(")")).alias("value"))


def write_result_text(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """Write one parenthesised, comma-separated row per line, in `order_by` order when given."""
    out = df.orderBy(*order_by) if order_by else df
    result_lines(out).write.mode("errorifexists").text(path)
