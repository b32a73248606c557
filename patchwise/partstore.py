"""Lasting tables kept as parts that are replaced together.

A part is a day of scores, a hash bucket of records or a whole small table. New
parts are written to folders of their own and count only once the commit log names
them, which is the last step: one row per changed part, all in one file. So a run
that fails halfway changes nothing, several tables switch at once, and parts that did
not change are not written again. Replaced and removed parts keep their files, so
whoever reads them already is not disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "seq bigint, name string, part string, path string"


@dataclass
class Change:
    """New rows of a table by their part. Parts in `gone` are removed unless the rows fill them."""

    rows: DataFrame | None = None
    part: Column | None = None
    gone: Iterable[str] = ()


class PartStore:
    """Tables under `folder`, for one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.folder}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def parts(self, name: str) -> dict[str, str]:
        """The valid parts of a table with their folders."""
        last = self._log().filter(F.col("name") == name).groupBy("part").agg(F.max_by("path", "seq").alias("path"))
        return {row.part: row.path for row in last.filter("path <> ''").collect()}

    def read(self, name: str, schema: str | StructType, parts: Iterable[str] | None = None) -> DataFrame:
        """The table as last committed, or some of its parts."""
        valid = self.parts(name)
        chosen = valid if parts is None else {part for part in parts if part in valid}
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(valid[part] for part in sorted(chosen)))

    def commit(self, changes: dict[str, Change]) -> None:
        """Write the changed parts of all tables, then switch to them at once."""
        rows = []
        seq = (self._log().agg(F.max("seq")).first()[0] or 0) + 1
        for name, change in changes.items():
            paths = dict.fromkeys(change.gone, "")
            if change.rows is not None:
                folder = f"{self.folder}/{name}/{seq:09d}-{uuid.uuid4().hex[:8]}"
                placed = change.rows.withColumn("_part", change.part.cast("string")).hint("rebalance", "_part")
                placed.write.partitionBy("_part").parquet(folder)
                found = self.spark.read.schema("_part string").parquet(folder).distinct().collect()
                paths |= {row._part: f"{folder}/_part={row._part}" for row in found}
            rows += [(seq, name, part, path) for part, path in paths.items()]
        if rows:
            self.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
