"""Partitioning and skew-handling utilities for work that would otherwise run in a single task."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.sources.folders import new_scratch_path

ROWS_PER_CHUNK = 10_000

# A million narrow rows make a broadcast table of about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

# Number of price rows a task can group and sort in memory.
ROWS_PER_TASK = 1_000_000
# Row count above which a symbol is considered skewed; far more than one row per day.
SKEWED_SYMBOL_ROWS = 50_000
# A quote can take under four bytes on disk, so a split holds up to five million quotes.
MAX_SPLIT_BYTES = 16 * 2**20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized, narrow DataFrame and hint a broadcast join if small, or sort-merge otherwise."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df.hint("merge")


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for ``keys``, without shuffling them.

    If there are too many keys to broadcast, all rows are returned as possible matches.
    """
    keys = keys.distinct()
    if keys.count() > MAX_BROADCAST_ROWS:
        return rows, rows.limit(0)
    return tuple(
        rows.join(F.broadcast(keys), keys.columns, how)
        for how in ("left_semi", "left_anti")
    )


@contextmanager
def setting_at_least(spark: SparkSession, key: str, least: int) -> Iterator[None]:
    """Temporarily raise an integer session config to a minimum of ``least``."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, max(int(original_value), least))
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def size_at_most(spark: SparkSession, key: str, most: int) -> Iterator[None]:
    """Temporarily cap a byte-size session config at ``most`` bytes."""
    original_value = spark.conf.get(key)
    n_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        original_value
    )
    spark.conf.set(key, min(n_bytes, most))
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def small_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input split size for jobs and streams started inside the block.

    A task that shuffles into hundreds of partitions buffers all its rows and spills those that do not fit.
    """
    return size_at_most(spark, "spark.sql.files.maxPartitionBytes", MAX_SPLIT_BYTES)


def estimate_num_tasks(
    rows: DataFrame, n_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Estimate the number of tasks needed for ``n_rows`` rows, with at least one per core."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / rows_per_task),
    )


def find_skewed_symbols(
    rows: DataFrame, symbol: str, threshold: int = SKEWED_SYMBOL_ROWS
) -> tuple[int, list[str]]:
    """Return the total row count and the symbols with more than ``threshold`` rows."""
    skewed_symbol = F.when(F.col("count") > threshold, F.col(symbol))
    counts = rows.groupBy(symbol).count()
    return tuple(
        counts.agg(F.zeroifnull(F.sum("count")), F.collect_list(skewed_symbol)).first()
    )


def split_skewed_symbols(rows: DataFrame) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the rows of non-skewed symbols, the rows of skewed symbols (or None), and the total count."""
    n_rows, skewed_symbols = find_skewed_symbols(rows, "symbol")
    if not skewed_symbols:
        return rows, None, n_rows
    is_skewed = F.col("symbol").isNotNull() & F.col("symbol").isin(skewed_symbols)
    return rows.filter(~is_skewed), rows.filter(is_skewed), n_rows


def merge_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, summing ``n_copies`` if the column is present."""
    if "n_copies" not in rows.columns:
        return rows.distinct()
    return rows.groupBy(rows.drop("n_copies").columns).agg(
        F.sum("n_copies").alias("n_copies")
    )


def deduplicate_skewed_symbols(rows: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate rows of skewed symbols, summing any ``n_copies``, and also return the input row count.

    Other symbols keep their duplicates, since removing those would shuffle the whole dataset for little gain.
    """
    non_skewed, skewed, n_rows = split_skewed_symbols(rows)
    return (
        non_skewed
        if skewed is None
        else non_skewed.unionByName(merge_duplicates(skewed))
    ), n_rows


def repartition_by_symbol(
    rows: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Repartition price rows by symbol while they are narrow, scaling the partition count to the input.

    Downstream per-symbol aggregations and windows need no further shuffle. Duplicates may be merged;
    see ``deduplicate_skewed_symbols``.
    """
    deduplicated, n_rows = deduplicate_skewed_symbols(rows)
    return deduplicated.repartition(
        estimate_num_tasks(rows, n_rows, rows_per_task), "symbol"
    )


def number_rows(
    rows: DataFrame, order: list[Column | str], n_rows: int | None = None
) -> DataFrame:
    """Add a one-based global row number, ``position``, in the given order without a single-partition sort.

    Rows are range-partitioned, sorted and assigned consecutive ids within each partition. A row's
    position is its row number within its partition plus the row count of all earlier partitions. The
    sort key should be nearly unique, since ties share a partition. Pass an approximate ``n_rows`` to
    keep the partitions small enough to sort in memory.

    Range boundaries are sampled and may change when a lost task is retried, so the sorted rows
    are materialized once and everything else is derived from that table.
    """
    spark = rows.sparkSession
    partition_args = [] if n_rows is None else [estimate_num_tasks(rows, n_rows)]
    sorted_rows = (
        rows.repartitionByRange(*partition_args, *order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "range_no": F.spark_partition_id(),
                "row_id": F.monotonically_increasing_id(),
            }
        )
    )
    path = new_scratch_path(spark, "sorted-rows")
    sorted_rows.write.parquet(path)
    materialized = spark.read.schema(sorted_rows.schema).parquet(path)

    # One row per shuffle partition, so the window and the broadcast stay small.
    running_window = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = (
        materialized.groupBy("range_no")
        .agg(F.count("*").alias("size"), F.max("row_id").alias("last_id"))
        .select(
            "range_no",
            (F.sum("size").over(running_window) - F.col("last_id")).alias("id_offset"),
        )
    )
    return materialized.join(F.broadcast(offsets), "range_no").select(
        (F.col("row_id") + F.col("id_offset")).alias("position"), *rows.columns
    )


def add_first_position(numbered_rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add each group's ``first_position`` to its rows. ``group_cols`` must be a prefix of the sort key.

    Each group covers a contiguous range of positions. Its first position is replicated to every chunk
    of that range, and the chunk salts the join key, so a large group is spread across tasks.
    """
    chunk = F.floor(F.col("position") / ROWS_PER_CHUNK)
    first_positions = (
        numbered_rows.groupBy(*group_cols)
        .agg(
            F.min("position").alias("first_position"),
            F.sequence(F.min(chunk), F.max(chunk)).alias("chunk"),
        )
        .withColumn("chunk", F.explode("chunk"))
    )
    return (
        numbered_rows.withColumn("chunk", chunk)
        .join(first_positions, [*group_cols, "chunk"])
        .drop("chunk")
    )


def find_connected_components(edges: DataFrame, node_column: str) -> DataFrame:
    """Resolve distinct edges from a node to a smaller ``root`` into edges to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in few rounds
    even on long chains. Star centres are computed by aggregation and written to disk before being joined
    back. This lets adaptive query execution split skewed joins, so no task holds a whole star. A
    checkpoint would not work: it preserves the aggregate's partitioning, and Spark only splits a join
    when both sides are shuffled.
    """
    spark = edges.sparkSession
    node = F.col(node_column)
    root = F.col("root")
    min_node = F.col("first")
    while True:
        undirected_edges = edges.unionByName(
            edges.select(root.alias(node_column), node.alias("root"))
        )
        nodes = undirected_edges.groupBy(node).agg(
            F.least(node, F.min(root)).alias("first"), F.count("*").alias("degree")
        )
        path = new_scratch_path(spark, "component-nodes")
        nodes.write.parquet(path)
        nodes = spark.read.schema(nodes.schema).parquet(path)
        # All components have converged to stars once every node with a smaller neighbour has degree 1.
        if nodes.filter((min_node < node) & (F.col("degree") > 1)).count() == 0:
            return edges

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        edges = edges.join(nodes.select(node.alias("root"), min_node), "root").select(
            node, min_node.alias("root")
        )

        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbours = edges.groupBy(node).agg(F.min(root).alias("first"))
        edges = (
            edges.join(min_neighbours, node_column)
            .select(
                F.when(root == min_node, node).otherwise(root).alias(node_column),
                min_node.alias("root"),
            )
            .distinct()
            .checkpoint()
        )


def replicate_to_tiles(series: DataFrame, n_blocks: Column) -> DataFrame:
    """Replicate series to tiles so that each pair is compared in exactly one tile.

    Symbols are hashed into ``n_blocks`` blocks, and a tile (``low_block``, ``high_block``) holds
    two of those blocks, or one block that is compared with itself. This bounds the matrix product
    per task, and each series is shuffled once per block instead of once per pair.
    ``tile_no`` is the zero-based tile index.
    """
    low = F.col("low_block")
    high = F.col("high_block")
    return (
        series.withColumn("block", F.pmod(F.xxhash64("symbol"), n_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumn("low_block", F.least("block", "other_block"))
        .withColumn("high_block", F.greatest("block", "other_block"))
        .withColumn("tile_no", (high * (high + 1) / 2 + low).cast("int"))
        .drop("other_block")
    )
