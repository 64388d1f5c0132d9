"""Register Parquet directories as tables in the Spark catalog, where bucketing metadata is stored.

All tables are external, so dropping or replacing one never modifies its data files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Force one scan task per bucket, and let bucketing by symbol satisfy a join on symbol and date.
BUCKET_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}
BACKING_TABLE_PROPERTY = "closebell.backing_table"


def generate_unique_name() -> str:
    return f"closebell_{uuid.uuid4().hex}"


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def write_bucketed(df: DataFrame, path: str, n_buckets: int) -> None:
    """Write Parquet partitioned by ``part``, bucketed by symbol and sorted by symbol and date."""
    temp_table = generate_unique_name()
    writer = (
        df.write.partitionBy("part")
        .bucketBy(n_buckets, "symbol")
        .sortBy("symbol", "trade_date")
    )
    try:
        writer.saveAsTable(temp_table, format="parquet", path=path)
    finally:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {temp_table}")


def create_table(
    spark: SparkSession,
    table_name: str,
    schema: str,
    root: str,
    folders: list[str],
    n_buckets: int | None,
) -> None:
    """Create a table with one partition per directory, bucketed by symbol if ``n_buckets`` is set."""
    bucket_clause = (
        f"CLUSTERED BY (symbol) SORTED BY (symbol, trade_date) INTO {n_buckets} BUCKETS"
    )
    spark.sql(f"""
        CREATE TABLE {table_name} ({schema}, folder_no int) USING parquet
        PARTITIONED BY (folder_no) {bucket_clause if n_buckets else ""} LOCATION {quote_literal(root)}
    """)
    partition_specs = [
        f"PARTITION (folder_no = {folder_no}) LOCATION {quote_literal(path)}"
        for folder_no, path in enumerate(folders)
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")


@contextmanager
def open_bucketed(
    spark: SparkSession, schema: str, root: str, folders: list[str], n_buckets: int
) -> Iterator[DataFrame]:
    """Yield a bucketed DataFrame that Spark can group, sort and join by symbol without a shuffle.

    Consume it inside the ``with`` block. On exit, its table is dropped and the session config is restored.
    """
    temp_table = generate_unique_name()
    original_conf = {key: spark.conf.get(key) for key in BUCKET_SETTINGS}
    try:
        for key, value in BUCKET_SETTINGS.items():
            spark.conf.set(key, value)
        create_table(spark, temp_table, schema, root, folders, n_buckets)
        yield spark.table(temp_table).drop("folder_no")
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def publish_view(
    spark: SparkSession,
    database: str,
    name: str,
    schema: str,
    root: str,
    folders: list[str],
    n_buckets: int | None,
) -> None:
    """Publish the directories as the view ``database.name`` for all sessions that share the catalog.

    Each call creates a new backing table, so the view is swapped atomically and no session keeps a stale
    cached file listing. An existing table or view that was not published this way is never replaced.
    """
    view = quote_identifier(database, name)
    backing_table = generate_unique_name()
    previous_table = None
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    if spark.catalog.tableExists(view):
        previous_table = dict(spark.sql(f"SHOW TBLPROPERTIES {view}").collect()).get(
            BACKING_TABLE_PROPERTY
        )
        if previous_table is None:
            raise ValueError(f"{view} exists, and does not belong to a warehouse")

    create_table(
        spark,
        quote_identifier(database, backing_table),
        schema,
        root,
        folders,
        n_buckets,
    )
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{BACKING_TABLE_PROPERTY}' = '{backing_table}')
        AS SELECT * EXCEPT (folder_no) FROM {quote_identifier(database, backing_table)}
    """)
    if previous_table:
        spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(database, previous_table)}")
