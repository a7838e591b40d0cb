"""A set of Parquet tables that change together.

Every change writes new files and then one small manifest, which names the
folders that make up each table.  The change happens when the manifest is
written: until then readers see all tables as they were, afterwards all as
they are now, however many tables and partitions it touched.  A stopped run
leaves files that no manifest names.  Files of earlier manifests stay for
readers that still use them and for the operator's retention policy.

A table may be partitioned.  The values of its first partition column are the
parts that a change can replace by themselves.  The manifest also lists the
deliveries that have been applied, and the last batch of each stream, so that a
job can tell a repeated one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adspark.sources.tables import _fs, clustered

# Tables written at a time by one change.
WRITERS = 4

_EMPTY = {"tables": {}, "applied": [], "batches": {}}


@dataclass(frozen=True)
class Layout:
    """Partition columns of a table and the order of rows within a partition."""

    partition_by: tuple[str, ...] = ()
    sort_by: tuple = ()


@dataclass
class Change:
    """What a commit does to the tables: `replace` a whole table, replace some `parts` of one, or `append` rows.

    `parts` maps a table to its new rows and the values of the first partition
    column that they replace; a value without new rows is emptied.
    """

    replace: dict[str, DataFrame] = field(default_factory=dict)
    parts: dict[str, tuple[DataFrame, Iterable]] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)


class Store:
    """The tables under `location` as of its newest manifest, or as of this object's last commit."""

    def __init__(self, spark: SparkSession, location: str, layouts: dict[str, Layout] | None = None):
        self.spark, self.location, self.layouts = spark, location.rstrip("/"), layouts or {}
        self.number, self._manifest = 0, dict(_EMPTY)
        fs, folder, jvm = _fs(spark, f"{self.location}/manifests")
        names = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        for path in sorted(names, key=lambda p: int(p.getName().removesuffix(".json")), reverse=True):
            self.number = max(self.number, int(path.getName().removesuffix(".json")))
            stream = fs.open(path)
            try:
                self._manifest = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                break
            except ValueError:
                continue  # Its writer was stopped halfway.
            finally:
                stream.close()

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def applied(self, delivery: str) -> bool:
        """Whether a delivery of this name is part of the tables."""
        return delivery in self._manifest["applied"]

    def last_batch(self, stream: str) -> int:
        """The last batch of a stream that is part of the tables, -1 before the first."""
        return self._manifest["batches"].get(stream, -1)

    def parts(self, table: str) -> dict[str, list[str]]:
        """The folders of each part of a table, by the value of its first partition column ("" without one)."""
        return self._manifest["tables"][table]["parts"]

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """A stored table; filters on its partition columns skip the other partitions."""
        if name not in self:
            raise FileNotFoundError(f"no table {name} in {self.location}")
        schema = T.StructType.fromJson(self._manifest["tables"][name]["schema"])
        by, base = self._manifest["tables"][name]["by"], f"{self.location}/{name}"
        paths = [f"{base}/{folder}/{by}={part}" if by else f"{base}/{folder}"
                 for part, folders in self.parts(name).items() for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema).select(*(columns or schema.names))
        found = self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
        return found.select(*(columns or schema.names))

    def _layout(self, name: str) -> Layout:
        return self.layouts.get(name, Layout())

    def _write(self, name: str, rows: DataFrame) -> tuple[dict, dict[str, list[str]]]:
        """Write rows to a new folder; returns their schema and the folder of each part that has rows."""
        layout, folder = self._layout(name), f"write={uuid.uuid4().hex}"
        target = f"{self.location}/{name}/{folder}"
        if not layout.partition_by:
            rows.write.parquet(target)
            return rows.schema.jsonValue(), {"": [folder]}
        by = list(layout.partition_by)
        clustered(rows, by, list(layout.sort_by)).write.partitionBy(*by).parquet(target)
        fs, path, _ = _fs(self.spark, target)
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        # Partition columns come back last, as text in the folders' names.
        fields = [f for f in rows.schema if f.name not in by] + [rows.schema[c] for c in by]
        return T.StructType(fields).jsonValue(), {n.partition("=")[2]: [folder] for n in names if "=" in n}

    def commit(self, change: Change, applied: str | None = None, batch: tuple[str, int] | None = None,
               afresh: bool = False) -> None:
        """Carry out a change as a whole; `applied` names the delivery, or `batch` the stream and batch, that it brings in.

        With `afresh` no other table and no delivery stays.  When another
        writer commits meanwhile, this commit fails and changes nothing.
        """
        jobs = [("replace", n, df) for n, df in change.replace.items()] + [
            ("parts", n, df) for n, (df, _) in change.parts.items()] + [("append", n, df) for n, df in change.append.items()]
        with ThreadPoolExecutor(WRITERS) as pool:
            written = list(pool.map(lambda job: self._write(*job[1:]), jobs))
        old = _EMPTY if afresh else self._manifest
        tables = {name: {**t, "parts": dict(t["parts"])} for name, t in old["tables"].items()}
        for (kind, name, _), (schema, parts) in zip(jobs, written):
            by = "".join(self._layout(name).partition_by[:1])
            table = tables.setdefault(name, {"schema": schema, "by": by, "parts": {}})
            if kind == "replace":
                table.update(schema=schema, by=by, parts=parts)
                continue
            if kind == "parts":
                for value in change.parts[name][1]:
                    table["parts"].pop(str(value), None)
            for value, folders in parts.items():
                table["parts"][value] = table["parts"].get(value, []) + folders
        manifest = {"tables": tables, "applied": old["applied"] + ([applied] if applied else []),
                    "batches": old["batches"] | (dict([batch]) if batch else {})}
        fs, path, _ = _fs(self.spark, f"{self.location}/manifests/{self.number + 1}.json")
        stream = fs.create(path, False)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        self.number, self._manifest = self.number + 1, manifest
