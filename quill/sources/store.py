"""A lasting table with one row per key, to which loads are added over time.

Each load writes only the rows that it changes, into a folder of its own.  A
small list of versions names the folders that make up the table; one new file
in this list is the last step of a load, so a load that stops before it leaves
the table as it was.  After several loads the folders are merged into one.
Older folders stay, and with them every older version.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators.current import latest_by

#: Loads after which the folders of a store are merged.
LOADS_TO_MERGE = 8


@dataclass(frozen=True)
class Version:
    """Number of a version, the folders it is read from, and its rows."""

    number: int = 0
    folders: tuple[str, ...] = ()
    rows: int = 0


@dataclass(frozen=True)
class Changes:
    """What became of the keys of a load, and the rows in the store after it."""

    inserted: int
    replaced: int
    ignored: int
    rows: int


@dataclass(frozen=True)
class KeyedStore:
    """The store at ``path``: ``columns`` (names and types) with one row for each ``keys``, the largest by ``order``.

    Only one load may run at a time.  Nulls in keys are equal to each other,
    and lowest in the order.  Rows that tie in the order should be equal.
    """

    spark: SparkSession
    path: str
    columns: dict[str, str]
    keys: list[str]
    order: list[str]
    loads_to_merge: int = field(default=LOADS_TO_MERGE)

    def versions(self) -> list[Version]:
        """All versions, the oldest first; none before the first load."""
        try:
            rows = self.spark.read.schema("number bigint, folders array<string>, rows bigint").json(f"{self.path}/versions").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((Version(r["number"], tuple(r["folders"]), r["rows"]) for r in rows), key=lambda v: v.number)

    def current(self) -> Version:
        return (self.versions() or [Version()])[-1]

    def _rows(self, version: Version, columns: list[str]) -> DataFrame:
        schema = ", ".join(f"`{name}` {kind}" for name, kind in self.columns.items())
        if not version.folders:
            return self.spark.createDataFrame([], schema).select(*columns)
        rows = self.spark.read.schema(schema + ", outcome string").option("basePath", self.path).parquet(
            *(f"{self.path}/{folder}" for folder in version.folders)).where("outcome != 'ignored'").select(*columns)
        return rows if len(version.folders) == 1 else latest_by(rows, self.keys, self.order)

    def read(self, version: Version | None = None) -> DataFrame:
        """The rows of ``version``, by default the current one."""
        return self._rows(version or self.current(), list(self.columns))

    def _write(self, rows: DataFrame) -> str:
        folder = f"load={uuid.uuid4().hex}"
        rows.write.partitionBy("outcome").parquet(f"{self.path}/{folder}")
        return folder

    def _publish(self, version: Version) -> None:
        row = self.spark.createDataFrame([(version.number, list(version.folders), version.rows)],
                                         "number bigint, folders array<string>, rows bigint")
        row.coalesce(1).write.mode("append").json(f"{self.path}/versions")

    def merge(self, load: DataFrame) -> Changes:
        """Add the rows of ``load`` whose key is new or that come later in the order than the stored row."""
        before = self.current()
        rows = latest_by(load.select(*self.columns), self.keys, self.order)
        if before.rows:
            stored = self._rows(before, self.keys + self.order).select(
                *(F.col(k).alias(f"_{k}") for k in self.keys), F.struct(*self.order).alias("_stored"))
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys]
            outcome = (F.when(F.col("_stored").isNull(), "inserted")
                       .when(F.struct(*self.order) > F.col("_stored"), "replaced").otherwise("ignored"))
            rows = rows.join(stored, same, "left").select(*self.columns, outcome.alias("outcome"))
        else:
            rows = rows.withColumn("outcome", F.lit("inserted"))
        folder = self._write(rows)
        counts = {r["outcome"]: r["count"] for r in self.spark.read.schema("outcome string").parquet(
            f"{self.path}/{folder}").groupBy("outcome").count().collect()}
        after = Version(before.number + 1, (*before.folders, folder), before.rows + counts.get("inserted", 0))
        self._publish(after)
        if len(after.folders) > self.loads_to_merge:
            merged = self._write(self.read(after).withColumn("outcome", F.lit("inserted")))
            self._publish(Version(after.number + 1, (merged,), after.rows))
        return Changes(*(counts.get(name, 0) for name in ("inserted", "replaced", "ignored")), after.rows)
