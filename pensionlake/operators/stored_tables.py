"""Stored tables whose versions share the partitions that didn't change.

A table is a folder with ``data``, where every load writes files of its own, and
``versions``, a list with one row per version that names the partition folders it
consists of.  A reload writes the partitions it touches and lists the rest as they
are.  Files are never changed or removed, so whoever reads an older version goes on
undisturbed.  A load that stops leaves files that no version names, and the next
one starts from the last complete version.  Each table takes one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pensionlake.operators.loads import null_safe_on, write_version
from pensionlake.session import new_run_path

VERSIONS = "version long, batch string, schema string, folders array<struct<part: string, folder: string>>, committed_at timestamp"
#: The folder name that stands for a null partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A table under ``path``, partitioned by one date or number column, or not at all."""

    def __init__(self, spark: SparkSession, path: str, partition: str | None = None):
        self.spark, self.path, self.partition = spark, path.rstrip("/"), partition

    @classmethod
    def new(cls, spark: SparkSession, name: str, partition: str | None = None) -> StoredTable:
        """An empty table at a fresh place in the work folder."""
        return cls(spark, new_run_path(spark, name), partition)

    def versions(self) -> DataFrame:
        """All versions; none before the first load."""
        try:
            return self.spark.read.schema(VERSIONS).parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], VERSIONS)

    def _version(self, number: int | None = None) -> Row | None:
        rows = self.versions()
        if number is not None:
            rows = rows.filter(F.col("version") == number)
        return rows.orderBy(F.desc("version")).first()

    def exists(self) -> bool:
        return self._version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The newest version's rows, or those of an older one."""
        found = self._version(version)
        if found is None:
            raise LookupError(f"{self.path} has no version {version or 'yet'}")
        return self._rows(found["schema"], found["folders"])

    def _rows(self, schema: str, folders: Sequence[Row]) -> DataFrame:
        fields = T.StructType.fromJson(json.loads(schema))
        if not folders:
            return self.spark.createDataFrame([], fields)
        data = f"{self.path}/data"
        return (self.spark.read.schema(fields).option("basePath", data)
                .parquet(*(f"{data}/{place['folder']}" for place in folders)).select(*fields.names))

    def _write(self, rows: DataFrame) -> list[Row]:
        """Write rows to a folder of their own and list its partitions."""
        load = f"load={uuid.uuid4().hex}"
        if "load" in rows.columns:
            raise ValueError("a stored table can't have a column named load")
        if self.partition is None:
            rows.write.parquet(f"{self.path}/data/{load}")
            return [Row(part=None, folder=load)]
        rows.write.partitionBy(self.partition).parquet(f"{self.path}/data/{load}")
        # The folders' names tell the partitions, so the rows needn't be read again.
        files = self.spark.read.schema(rows.schema).parquet(f"{self.path}/data/{load}").inputFiles()
        names = sorted({file.split("/")[-2] for file in files})
        return [Row(part=name.partition("=")[2], folder=f"{load}/{name}") for name in names]

    def _publish(self, schema: str, folders: Sequence[Row], batch: str | None) -> int:
        last = self._version()
        version = 1 if last is None else last["version"] + 1
        row = self.spark.createDataFrame([(version, batch, schema, [tuple(place) for place in folders], None)], VERSIONS)
        row.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return version

    def replace(self, batch: DataFrame, scope: Sequence[str], quarantine: str | None = None) -> DataFrame:
        """Delete the stored rows whose scope occurs in the batch, then add the batch.

        Scopes are compared null-safe.  Only partitions that lose rows are written
        anew; if the scope names the partition column, those that the batch has rows of.
        A scope of just that column replaces whole partitions, an empty one the whole table.
        An empty batch changes nothing, and repeating a batch gives the same rows.
        With ``quarantine``, batch rows without a partition value stay out of this table
        and are written to one of that name.
        """
        if quarantine is not None and self.partition is None:
            raise ValueError("only a partitioned table can keep out rows without a partition value")
        last, added = self._version(), self._write(batch)
        if quarantine is not None:
            write_version(self.spark, self._rows(batch.schema.json(), [place for place in added if place["part"] == NO_VALUE]), quarantine)
            added = [place for place in added if place["part"] != NO_VALUE]
        if last is None:
            self._publish(batch.schema.json(), added, None)
            return self.read()
        gone, kept = last["folders"], []
        if self.partition in scope:
            parts = {place["part"] for place in added}
            gone = [place for place in gone if place["part"] in parts]
        if set(scope) - {self.partition}:
            scopes = self._rows(batch.schema.json(), added).select(*scope).distinct()
            if self.partition is not None and self.partition not in scope:
                stored = self._rows(last["schema"], gone)
                hit = stored.join(scopes, null_safe_on(stored, scopes, scope), "left_semi")
                touched = {part for part, in hit.select(F.coalesce(F.col(self.partition).cast("string"), F.lit(NO_VALUE))).distinct().collect()}
                gone = [place for place in gone if place["part"] in touched]
            if gone:
                old = self._rows(last["schema"], gone)
                kept = self._write(old.join(scopes, null_safe_on(old, scopes, scope), "left_anti"))
        elif not scope and self._rows(batch.schema.json(), added).isEmpty():
            gone = []
        self._publish(last["schema"], [place for place in last["folders"] if place not in gone] + kept + added, None)
        return self.read()

    def append(self, batch: DataFrame, batch_id: str | None = None) -> list[str]:
        """Add rows, matching columns by name, and return the columns that the table lacks.

        Columns that the batch lacks are null.  A batch with a ``batch_id`` is added
        once, however often it is repeated; one without is added each time.
        An empty batch writes nothing.  The first batch gives a new table its columns.
        """
        last = self._version()
        fields = batch.schema if last is None else T.StructType.fromJson(json.loads(last["schema"]))
        dropped = [name for name in batch.columns if name not in fields.names]
        if len(dropped) == len(batch.columns):
            raise ValueError("the batch shares no column with the table")
        done = batch_id is not None and not self.versions().filter(F.col("batch") == batch_id).isEmpty()
        if done or batch.isEmpty():
            return dropped
        rows = batch.select(*(F.col(f.name).cast(f.dataType).alias(f.name) if f.name in batch.columns
                              else F.lit(None).cast(f.dataType).alias(f.name) for f in fields))
        self._publish(fields.json(), (last["folders"] if last else []) + self._write(rows), batch_id)
        return dropped
