"""Path utilities for scratch directories on shared storage and for versioned tables.

A table produced by a single write, such as an export, is a directory of numbered versions like
``v000002-9f3c1a7e``. Jobs never overwrite or delete a version. They write the next one, which is
committed once Spark writes its ``_SUCCESS`` marker, so a failed job leaves the previous version
readable. For atomic updates across multiple tables, see ``closebell.sources.store``.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{8}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure a shared directory is configured for ``DataFrame.checkpoint`` and return its path.

    The path comes from ``spark.checkpoint.dir``. Only a local session may fall back to a
    temporary directory, because cluster executors cannot access each other's local disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="closebell-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, for intermediate tables or as a default output location."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_to_scratch(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame by writing it to a scratch directory and reading it back.

    Unlike a checkpoint, this gives Spark accurate size statistics and lets it split skewed joins.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def next_version_path(
    spark: SparkSession, table_dir: str, version: int | None = None
) -> str:
    """Return a unique path for the table's next version, or for a new attempt at the given version."""
    if version is None:
        version = (
            max((version for version, _ in _list_versions(spark, table_dir)), default=0)
            + 1
        )
    return f"{table_dir}/v{version:06d}-{uuid.uuid4().hex[:8]}"


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    for _, path in reversed(_list_versions(spark, table_dir)):
        if "_SUCCESS" in list_dir(spark, path):
            return path
    return None


def list_committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Return the paths of all committed versions, oldest first, keeping one attempt per version.

    Used to read append-only logs, such as alerts and quarantined rows, that add a version per batch.
    """
    versions = _list_versions(spark, table_dir)
    committed_paths = {
        version: path
        for version, path in versions
        if "_SUCCESS" in list_dir(spark, path)
    }
    return list(committed_paths.values())


def _list_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    matches = (VERSION_PATTERN.fullmatch(name) for name in list_dir(spark, table_dir))
    return sorted(
        (int(match[1]), f"{table_dir}/{match[0]}") for match in matches if match
    )


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """List a directory with the Hadoop FileSystem API, which supports local paths, HDFS and object stores."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths against a different base."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )
