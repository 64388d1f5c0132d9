"""A store for the tables in an output directory, with atomic multi-table commits.

A table is a list of plain Parquet directories, so reading it takes a single scan. Every overwrite,
append or partition overwrite goes to a new directory. A job commits with a final write to
``contents``, the manifest of active directories. A job that fails before that leaves the published
tables unchanged.

Quote tables are partitioned by month, because quotes and their corrections arrive by date.
Warehouse tables are bucketed by symbol, because the warehouse's rules are applied per symbol.
"""

import json
from collections.abc import Collection
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.partitioning import setting_at_least
from closebell.sources import catalog
from closebell.sources.folders import (
    qualify_path,
    latest_version_path,
    list_dir,
    next_version_path,
)

PartitionIds = Collection[int] | None

# Concurrent partition writers per task, each buffering a row group. Beyond this, Spark falls back to sorting.
MAX_OPEN_PARTITIONS = 100
ROW_GROUP_BYTES = 8 * 2**20


def month_partition(day: Column | str) -> Column:
    """Return a date's month partition ID, such as 202012. Null dates map to partition 0."""
    return F.zeroifnull(F.year(day) * 100 + F.month(day))


def get_month_partitions(days: Collection[date]) -> set[int]:
    return {day.year * 100 + day.month for day in days}


class Store:
    """The last published snapshot of the tables, plus a job's staged changes. Requires a single writer.

    ``tables`` maps each table name to its (partition ID, directory) pairs. ``notes`` holds arbitrary
    job metadata, which is published along with the tables.

    The ``overwrite_partitions`` parameter selects the partitions to replace: None overwrites the whole
    table, and an empty list appends.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.version = latest_version_path(spark, f"{self.folder}/contents")
        manifest = (
            json.loads(spark.read.text(self.version).first().value)
            if self.version
            else {}
        )
        self.tables: dict[str, list[tuple[int, str]]] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    def publish(self) -> None:
        """Atomically commit all staged changes."""
        if latest_version_path(self.spark, f"{self.folder}/contents") != self.version:
            raise FileExistsError(
                f"another job has changed {self.folder} in the meantime"
            )
        path = next_version_path(self.spark, f"{self.folder}/contents")
        manifest_json = json.dumps({"tables": self.tables, "notes": self.notes})
        self.spark.range(1, numPartitions=1).select(F.lit(manifest_json)).write.text(
            path
        )
        self.version = path

    def folders(self, name: str, partitions: PartitionIds = None) -> list[str]:
        entries = self.tables.get(name, [])
        return [
            f"{self.folder}/{folder}"
            for part, folder in entries
            if partitions is None or part in partitions
        ]

    def read(
        self, name: str, schema: str, partitions: PartitionIds = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. A table that was never written reads as empty."""
        return self.spark.read.schema(schema).parquet(*self.folders(name, partitions))

    def write(self, name: str, rows: DataFrame, append: bool = False) -> DataFrame:
        """Overwrite or append to an unpartitioned table, and return the new rows read back from storage."""
        path = next_version_path(self.spark, f"{self.folder}/{name}")
        rows.write.parquet(path)
        self._record(name, {0: path}, [] if append else None)
        return self.spark.read.schema(rows.schema).parquet(path)

    def write_parts(
        self, name: str, rows: DataFrame, overwrite_partitions: PartitionIds = None
    ) -> list[int]:
        """Write rows partitioned by the ``part`` column, and return the IDs of the written partitions.

        The rows are neither shuffled nor sorted, so a task can stream any number of them.
        """
        path = next_version_path(self.spark, f"{self.folder}/{name}")
        writer = rows.write.option("parquet.block.size", ROW_GROUP_BYTES).option(
            "compression", "zstd"
        )
        with setting_at_least(
            rows.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            MAX_OPEN_PARTITIONS,
        ):
            writer.partitionBy("part").parquet(path)
        return self._record(name, self._parts_in(path), overwrite_partitions)

    def write_months(
        self,
        name: str,
        rows: DataFrame,
        overwrite_partitions: PartitionIds = None,
        day: Column | str = "trade_date",
    ) -> list[int]:
        """Write rows partitioned by month. Rebalancing sends each month to one task and splits large months."""
        rebalanced_df = rows.withColumn("part", month_partition(day)).hint(
            "rebalance", "part"
        )
        return self.write_parts(name, rebalanced_df, overwrite_partitions)

    def bucket_of(self, symbol: Column | str) -> Column:
        """Return a symbol's partition ID, which equals its Spark bucket ID. Requires ``notes["n_buckets"]``."""
        return F.pmod(F.hash(symbol), F.lit(self.notes["n_buckets"]))

    def write_buckets(
        self, name: str, rows: DataFrame, overwrite_partitions: PartitionIds = None
    ) -> list[str]:
        """Write rows bucketed by symbol without a shuffle, and return the new directories.

        Each task writes one file per bucket present in its input.
        """
        path = next_version_path(self.spark, f"{self.folder}/{name}")
        rows = rows.withColumn("part", self.bucket_of("symbol"))
        catalog.write_bucketed(rows, path, self.notes["n_buckets"])
        partition_paths = self._parts_in(path)
        self._record(name, partition_paths, overwrite_partitions)
        return list(partition_paths.values())

    def bucketed(
        self, name: str, schema: str, partitions: PartitionIds = None
    ) -> AbstractContextManager[DataFrame]:
        """Open a bucketed table for shuffle-free processing; see ``catalog.open_bucketed``."""
        return self.open_folders(name, schema, self.folders(name, partitions))

    def open_folders(
        self, name: str, schema: str, folders: list[str]
    ) -> AbstractContextManager[DataFrame]:
        root = f"{self.folder}/{name}"
        return catalog.open_bucketed(
            self.spark, schema, root, folders, self.notes["n_buckets"]
        )

    def _parts_in(self, path: str) -> dict[int, str]:
        partition_dirs = (
            name for name in list_dir(self.spark, path) if name.startswith("part=")
        )
        return {
            int(name.removeprefix("part=")): f"{path}/{name}" for name in partition_dirs
        }

    def _record(
        self,
        name: str,
        partition_paths: dict[int, str],
        overwrite_partitions: PartitionIds,
    ) -> list[int]:
        entries = [] if overwrite_partitions is None else self.tables.get(name, [])
        retained_entries = [
            (part, folder)
            for part, folder in entries
            if part not in overwrite_partitions
        ]
        new_entries = [
            (part, path.removeprefix(f"{self.folder}/"))
            for part, path in sorted(partition_paths.items())
        ]
        self.tables[name] = retained_entries + new_entries
        return sorted(partition_paths)
