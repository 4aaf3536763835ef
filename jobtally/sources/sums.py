"""Tables of sums that grow by small files and are added up when read.

Each load or micro-batch writes the sums of its own rows to a folder named by its number, so it touches
nothing that is stored, holds no state, and drops no late row; repeated after a failure, it
replaces what it wrote. Readers add up the rows of equal keys. :meth:`SumTable.merge_older` adds up
finished batches into one set of files, which bounds what a reader lists. Files that it makes
superfluous stay; a retention job may remove ``changes/span=N`` and ``merged/N`` below the recorded number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtally.session import path_exists
from jobtally.sources.records import read_record, write_record

SPAN = 100  # batches that share a folder
MERGE_EVERY = 100  # batches after which older ones are added up


@dataclass(frozen=True)
class SumTable:
    """Rows of ``schema`` (DDL text) under ``path``.

    ``add_up`` reduces rows of equal keys to one and keeps the schema; its input also has the number
    of each row's ``batch``, so that it can prefer the newest value of a column.
    """

    spark: SparkSession
    path: str
    schema: str
    add_up: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, batch: int) -> None:
        """Write the sums of one batch; batches are numbered without gaps, from any number on."""
        rows.write.mode("overwrite").parquet(f"{self.path}/changes/span={batch // SPAN}/batch={batch}")

    def rows(self, before: int | None = None) -> DataFrame:
        """Stored rows of batches below ``before`` (default: all), several per key, with ``batch``."""
        merged = self._merged()
        span, folders = (merged + 1) // SPAN, []
        while path_exists(self.spark, f"{self.path}/changes/span={span}"):
            folders.append(f"{self.path}/changes/span={span}")
            span += 1
        full = f"{self.schema}, batch long"
        found = self.spark.createDataFrame([], full)
        if folders:
            found = (self.spark.read.schema(f"{self.schema}, span long, batch long").option("basePath", f"{self.path}/changes")
                     .parquet(*folders).where(F.col("batch") > merged).drop("span"))
        if before is not None:
            found = found.where(F.col("batch") < before)
        if merged >= 0:
            older = self.spark.read.schema(self.schema).parquet(f"{self.path}/merged/{merged}")
            found = found.unionByName(older.withColumn("batch", F.lit(merged).cast("long")))
        return found

    def read(self, before: int | None = None) -> DataFrame:
        """One row per key."""
        return self.add_up(self.rows(before))

    def merge_older(self, batch: int, every: int = MERGE_EVERY) -> None:
        """Add up all batches before ``batch`` once there are ``every``; for the writer of ``batch`` to call.

        The batch itself may still be repeated and is left out.
        """
        if batch - 1 - self._merged() >= every:
            self.read(before=batch).write.mode("overwrite").parquet(f"{self.path}/merged/{batch - 1}")
            write_record(self.spark, f"{self.path}/record", {"merged": batch - 1})

    def _merged(self) -> int:
        return read_record(self.spark, f"{self.path}/record").get("merged", -1)
