"""Incrementally update tables from quote and correction files in a landing directory.

Each job processes new files in micro-batches and returns the table it maintains. Rerun it whenever
more files arrive. Every job needs its own ``out_dir``, which holds its tables and its streaming
checkpoint.

A quote can be restated months later and late rows must not be dropped, so a watermark cannot expire
per-quote state. That state is persisted in tables instead (``closebell.sources.store``). They are
partitioned by month, and a batch overwrites only the affected partitions.

The tables are committed together with their batch ID. A batch that is replayed after a restart
therefore starts from the same state, or is skipped if it was already committed.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import finite_or_null
from closebell.functions.partitioning import repartition_by_symbol, small_file_splits
from closebell.operators.corrections import (
    CURRENT_PRICES_SCHEMA,
    KEY,
    MONTH_KEY,
    quotes_to_changes,
    repartition_by_month,
    merge_current_prices,
    merge_into_months,
    get_latest_messages,
)
from closebell.operators.screening import linked_days
from closebell.plans.screen_review import summarize_daily_returns
from closebell.sources import schemas
from closebell.sources.arrivals import take_new_files
from closebell.sources.calendars import trading_days
from closebell.sources.folders import next_version_path
from closebell.sources.store import Store, month_partition, get_month_partitions
from closebell.study import Study

FILES_PER_BATCH = 1000

LATEST_PRICES_SCHEMA = (
    "ticker string, trade_date date, adj_close double, last_loaded_at timestamp_ntz, "
    "n_deliveries bigint"
)
DISTINCT_PRICES_SCHEMA = "ticker string, trade_date date, adj_close double"
DAILY_RETURNS_SCHEMA = "ticker string, trade_date date, prev_date date, ret double"
TICKER_STATUS_SCHEMA = (
    "ticker string, price_count bigint, max_ret double, standing string"
)
MONTHLY_STATS_SCHEMA = (
    "ticker string, y int, m int, n_prices bigint, min_adj_close double, avg_adj_close double, "
    "max_adj_close double, std_adj_close double"
)
DRAWDOWN_SCHEMA = (
    "ticker string, last_date date, last_price double, peak_date date, peak_price double, "
    "drawdown double"
)


def read_file_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def run_micro_batches(
    stream_df: DataFrame, out_dir: str, batch_fn: Callable[[Store, DataFrame], None]
) -> Store:
    """Apply each pending micro-batch to the table store exactly once, and return the updated store."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, out_dir)
        if store.notes.get("batch", -1) < batch_id:
            store.notes["batch"] = batch_id
            batch_fn(store, batch_df)
            store.publish()

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{out_dir}/checkpoint"
    )
    with small_file_splits(stream_df.sparkSession):
        writer.trigger(availableNow=True).start().awaitTermination()
    return Store(stream_df.sparkSession, out_dir)


def append_to_log(store: Store, log_name: str, rows: DataFrame) -> None:
    """Write this batch's rows as a new log version. Consumers find it with ``list_committed_versions``."""
    rows.write.parquet(
        next_version_path(
            store.spark, f"{store.folder}/{log_name}", store.notes["batch"] + 1
        )
    )


def get_null_key_rows(batch_df: DataFrame) -> DataFrame:
    return batch_df.filter(F.col("ticker").isNull() | F.col("trade_date").isNull())


def get_affected_date_pairs(
    date_pairs: list[tuple[date, date]], changed_dates: set[date]
) -> list[tuple[date, date]]:
    """Return the (date, previous trading date) pairs in which either date has a changed price."""
    return [pair for pair in date_pairs if not changed_dates.isdisjoint(pair)]


def upsert_latest_prices(store: Store, batch_df: DataFrame) -> set[date]:
    """Upsert quotes into ``latest_prices`` and return their trade dates.

    Keeps the most recently loaded record per ticker and date, breaking ties by highest price.
    """
    updates_df = batch_df.dropna(subset=KEY).select(
        *KEY,
        finite_or_null("adj_close").alias("adj_close"),
        F.col("loaded_at").alias("last_loaded_at"),
        F.lit(1).alias("n_deliveries"),
    )

    def keep_latest(rows: DataFrame) -> DataFrame:
        latest_record = F.max(F.struct("last_loaded_at", "adj_close")).alias("winner")
        aggregated_df = rows.groupBy(MONTH_KEY).agg(
            latest_record, F.sum("n_deliveries").alias("n_deliveries")
        )
        return aggregated_df.select(*MONTH_KEY, "winner.*", "n_deliveries")

    return merge_into_months(
        store, "latest_prices", LATEST_PRICES_SCHEMA, updates_df, keep_latest
    )


def merge_distinct_prices(store: Store, batch_df: DataFrame) -> set[date]:
    """Merge finite prices into ``distinct_prices`` and return their trade dates."""
    updates_df = batch_df.select(
        *KEY, finite_or_null("adj_close").alias("adj_close")
    ).dropna()
    return merge_into_months(
        store,
        "distinct_prices",
        DISTINCT_PRICES_SCHEMA,
        updates_df,
        lambda rows: rows.distinct(),
    )


def ingest_quotes(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest price per ticker and date in ``latest_prices``.

    Rows with a null ticker or date are appended to the ``quarantined_quotes`` log.
    """

    def ingest_batch(store: Store, batch_df: DataFrame) -> None:
        append_to_log(store, "quarantined_quotes", get_null_key_rows(batch_df))
        upsert_latest_prices(store, batch_df)

    stream_df = read_file_stream(spark, landing_dir, schemas.QUOTES, files_per_batch)
    return run_micro_batches(stream_df, out_dir, ingest_batch).read(
        "latest_prices", LATEST_PRICES_SCHEMA
    )


def apply_corrections(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply incoming correction messages to ``current_prices``, and return the corrected keys.

    Each run first merges any new quote files, which never reverts a correction. If a previously merged
    file has changed, the job fails rather than ignore the change. Messages with a null key are appended
    to the ``quarantined_messages`` log.
    """
    initial_store = Store(spark, out_dir)
    new_files = take_new_files(
        initial_store, "merged_files", f"{data_dir}/eod_quotes.parquet", mirror=False
    )
    if new_files:
        merge_current_prices(
            initial_store,
            quotes_to_changes(
                spark.read.schema(schemas.QUOTES).parquet(*new_files.paths)
            ),
        )
        initial_store.publish()

    def merge_corrections(store: Store, batch_df: DataFrame) -> None:
        append_to_log(store, "quarantined_messages", get_null_key_rows(batch_df))
        merge_current_prices(store, get_latest_messages(batch_df))

    stream_df = read_file_stream(
        spark, landing_dir, schemas.QUOTE_UPDATES, files_per_batch
    )
    prices_df = run_micro_batches(stream_df, out_dir, merge_corrections).read(
        "current_prices", CURRENT_PRICES_SCHEMA
    )
    return prices_df.filter(F.col("update_id").isNotNull()).select(
        *KEY, "update_id", "was_present", "old_adj_close", "is_present", "adj_close"
    )


def maintain_daily_returns(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update ``daily_returns`` from the latest prices of consecutive trading days.

    A late or restated price updates its own return and the next trading day's. Month-end prices are
    replicated into the next month's partition as base prices, so a single shuffle covers both the return
    calculation and the partitioned write.
    """
    calendar_df = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )
    days_df = linked_days(calendar_df.filter(F.col("trading") == 1)).drop("trading")
    days_df = spark.createDataFrame(days_df.toArrow())
    date_pairs = [tuple(pair) for pair in days_df.dropna().collect()]
    month = month_partition("trade_date")
    date_window = Window.partitionBy("part", "ticker").orderBy("trade_date")

    def update_returns(store: Store, batch_df: DataFrame) -> None:
        months = get_month_partitions(
            [
                day
                for day, _ in get_affected_date_pairs(
                    date_pairs, upsert_latest_prices(store, batch_df)
                )
            ]
        )
        if not months:
            return
        base_months = get_month_partitions(
            [
                prev_day
                for day, prev_day in date_pairs
                if get_month_partitions([day]) <= months
            ]
        )
        prices_df = store.read(
            "latest_prices", DISTINCT_PRICES_SCHEMA, months | base_months
        )
        partition_dates_df = days_df.select(
            month.alias("part"), F.explode(F.array(days_df.columns)).alias("trade_date")
        )
        partition_prices_df = prices_df.join(
            F.broadcast(
                partition_dates_df.filter(F.col("part").isin(months)).distinct()
            ),
            "trade_date",
        )
        returns_df = (
            repartition_by_month(partition_prices_df, prices_df.count(), len(months))
            .withColumn(
                "before", F.lag(F.struct("trade_date", "adj_close")).over(date_window)
            )
            .join(F.broadcast(days_df), "trade_date")
            .filter(
                (F.col("before.trade_date") == F.col("prev_date"))
                & (month == F.col("part"))
            )
            .select(
                *MONTH_KEY,
                "prev_date",
                (F.try_divide("adj_close", "before.adj_close") - 1).alias("ret"),
            )
        )
        store.write_parts("daily_returns", returns_df, months)

    stream_df = read_file_stream(spark, landing_dir, schemas.QUOTES, files_per_batch)
    return run_micro_batches(stream_df, out_dir, update_returns).read(
        "daily_returns", DAILY_RETURNS_SCHEMA
    )


def monitor_exclusions(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    out_dir: str,
    study: Study = Study(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each ticker's status under the warehouse's completeness and outlier screens in ``standings``.

    Every version of a restated price counts, so a ticker's maximum return never decreases. The ticker
    is appended to the ``alerts`` log in the batch where that return first exceeds the limit.
    """
    calendar_df = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )
    date_pairs = [
        tuple(pair)
        for pair in linked_days(calendar_df).drop("trading").dropna().collect()
    ]
    required_rows = study.required_rows(len(trading_days(calendar_df, study)))
    is_outlier = F.col("max_ret") > study.max_return
    status = (
        F.when(F.col("price_count") < required_rows, "incomplete")
        .when(is_outlier, "outlier")
        .otherwise("ok")
    )

    def update_statuses(store: Store, batch_df: DataFrame) -> None:
        required_dates = {
            day
            for pair in get_affected_date_pairs(
                date_pairs, merge_distinct_prices(store, batch_df)
            )
            for day in pair
        }
        prices_df = store.read(
            "distinct_prices",
            DISTINCT_PRICES_SCHEMA,
            get_month_partitions(required_dates),
        )
        if required_dates:
            prices_df = prices_df.filter(
                F.col("trade_date").between(min(required_dates), max(required_dates))
            )
        prices_df = repartition_by_symbol(
            prices_df.withColumnRenamed("ticker", "symbol")
        )
        returns_df = summarize_daily_returns(prices_df, calendar_df)

        previous_df = store.read("standings", TICKER_STATUS_SCHEMA)
        new_counts_df = batch_df.select("ticker", F.lit(1).alias("price_count"))
        status_df = (
            previous_df.unionByName(new_counts_df, allowMissingColumns=True)
            .unionByName(
                returns_df.select(F.col("symbol").alias("ticker"), "max_ret"),
                allowMissingColumns=True,
            )
            .groupBy("ticker")
            .agg(
                F.sum("price_count").alias("price_count"),
                F.max("max_ret").alias("max_ret"),
            )
            .withColumn("standing", status)
        )
        outliers_df = store.write("standings", status_df).filter(is_outlier)
        append_to_log(
            store,
            "alerts",
            outliers_df.join(previous_df.filter(is_outlier), "ticker", "left_anti"),
        )

    in_period = F.col("ticker").isNotNull() & F.col("trade_date").between(
        study.start, study.end
    )
    stream_df = read_file_stream(
        spark, landing_dir, schemas.QUOTES, files_per_batch
    ).filter(in_period)
    return run_micro_batches(stream_df, out_dir, update_statuses).read(
        "standings", TICKER_STATUS_SCHEMA
    )


def maintain_monthly_stats(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update ``monthly_stats``, deduplicating prices across all batches."""
    price = F.col("adj_close")
    is_constant = (F.count(price) > 1) & (F.min(price) == F.max(price))

    def update_stats(store: Store, batch_df: DataFrame) -> None:
        months = get_month_partitions(merge_distinct_prices(store, batch_df))
        stats_df = (
            store.read("distinct_prices", DISTINCT_PRICES_SCHEMA, months)
            .groupBy(
                "ticker",
                F.year("trade_date").alias("y"),
                F.month("trade_date").alias("m"),
            )
            .agg(
                F.count(price).alias("n_prices"),
                F.min(price).alias("min_adj_close"),
                F.avg(price).alias("avg_adj_close"),
                F.max(price).alias("max_adj_close"),
                F.when(is_constant, 0.0)
                .otherwise(F.stddev_samp(price))
                .alias("std_adj_close"),
            )
        )
        store.write_months(
            "monthly_stats", stats_df, months, day=F.make_date("y", "m", F.lit(1))
        )

    stream_df = read_file_stream(spark, landing_dir, schemas.QUOTES, files_per_batch)
    return run_micro_batches(stream_df, out_dir, update_stats).read(
        "monthly_stats", MONTHLY_STATS_SCHEMA
    )


def maintain_drawdown_board(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each ticker's latest price, peak price and drawdown in the ``board`` table.

    The only state is two maxima per ticker, so it is kept in Spark's built-in state store.
    """
    price = F.col("adj_close")
    age = -F.unix_date("trade_date")
    drawdown_df = (
        read_file_stream(spark, landing_dir, schemas.QUOTES, files_per_batch)
        .dropna(subset=KEY)
        .filter(finite_or_null("adj_close") > 0)
        .groupBy("ticker")
        .agg(
            F.max(F.struct("trade_date", "loaded_at", price)).alias("latest"),
            F.max(F.struct(price, age.alias("age"), "trade_date")).alias("peak"),
        )
        .select(
            "ticker",
            F.col("latest.trade_date").alias("last_date"),
            F.col("latest.adj_close").alias("last_price"),
            F.col("peak.trade_date").alias("peak_date"),
            F.col("peak.adj_close").alias("peak_price"),
        )
        .withColumn("drawdown", F.col("last_price") / F.col("peak_price") - 1)
    )

    # Replayed batches must still run to update the state store. The upsert is idempotent, so this is safe.
    def upsert_drawdowns(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, out_dir)
        previous_df = store.read("board", DRAWDOWN_SCHEMA).withColumn(
            "is_new", F.lit(False)
        )
        combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            previous_df
        )
        latest_df = combined_df.groupBy("ticker").agg(
            F.max_by(F.struct(batch_df.columns), "is_new").alias("row")
        )
        store.write("board", latest_df.select("row.*"))
        store.publish()

    (
        drawdown_df.writeStream.outputMode("update")
        .foreachBatch(upsert_drawdowns)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return Store(spark, out_dir).read("board", DRAWDOWN_SCHEMA)
