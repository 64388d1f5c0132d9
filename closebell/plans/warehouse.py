"""Build the warehouse: an exclusion list, snapshots of clean prices and returns, and their exports.

Table dependencies::

    exclusions -> prices -> returns
                  prices -> export_daily_prices, export_monthly_prices
                            returns -> export_daily_returns

Screening rules are defined in ``closebell.operators.screening``. Prices are shuffled once to bucket them
by symbol, and are sorted within each file. Returns are joined and written with the same bucketing, so a
lookup reads a single bucket and an update rewrites only the buckets of the affected symbols.

These jobs run full builds from the source files; ``closebell.plans.upkeep`` handles incremental updates.
Each job publishes its tables together after its last write, so an interrupted job is safe to rerun.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.measures import day_bitmap, day_bucket
from closebell.functions.partitioning import (
    MAX_SPLIT_BYTES,
    ROWS_PER_TASK,
    broadcast_if_small,
    merge_duplicates,
    number_rows,
    setting_at_least,
    size_at_most,
    small_file_splits,
    split_skewed_symbols,
    estimate_num_tasks,
)
from closebell.operators import corrections, screening
from closebell.sources import catalog, schemas
from closebell.sources.calendars import complete_calendar, add_trading_day_columns
from closebell.sources.folders import (
    latest_version_path,
    next_version_path,
    new_scratch_path,
    materialize_to_scratch,
)
from closebell.sources.index_files import INDEX_BARS_SCHEMA
from closebell.sources.store import PartitionIds, Store
from closebell.study import Study

EXCLUSIONS_SCHEMA = "symbol string, reason string"
PRICES_SCHEMA = "symbol string, trade_date date, adj_close double"
RETURNS_SCHEMA = "symbol string, trade_date date, ret double"
SNAPSHOT_SCHEMAS = {"prices": PRICES_SCHEMA, "returns": RETURNS_SCHEMA}

# A new warehouse gets one bucket per ROWS_PER_TASK rows, and at least one per core. Past this limit
# the buckets grow in size instead, since each one adds a directory and a catalog partition.
MAX_BUCKETS = 20_000


@dataclass(frozen=True)
class SymbolSelection:
    """A set of symbols to use as a join filter, and the IDs of the buckets that contain them."""

    symbols: DataFrame
    buckets: list[int]


class Warehouse(Store):
    """The stored tables of one study, and the steps that write them.

    Every step applies the previously stored vendor correction messages, downloaded index bars and
    manual exclusions, so a refresh never reverts a correction.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, study: Study
    ) -> None:
        super().__init__(spark, out_dir or new_scratch_path(spark, "warehouse"))
        self.data_dir, self.study = data_dir, study

    def read_input(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.data_dir}/{table_name}.parquet"
        )

    @cached_property
    def calendar(self) -> DataFrame:
        """The calendar with trading-day columns, one row per day. Computed once and shared by all steps."""
        days = self.read_input("custom_calendar", schemas.CALENDAR)
        return self.spark.createDataFrame(add_trading_day_columns(days).toArrow())

    def publish(self) -> None:
        """Commit all pending changes, and update the catalog if the tables are registered."""
        super().publish()
        if "database" in self.notes:
            register_tables(self, self.notes["database"])

    def choose_buckets(self, n_rows: int) -> None:
        """Set the bucket count from the row count, unless the warehouse already has one."""
        n_buckets = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(n_rows / ROWS_PER_TASK),
        )
        self.notes.setdefault("n_buckets", min(n_buckets, MAX_BUCKETS))

    def gather_by_bucket(self, rows: DataFrame) -> DataFrame:
        """Repartition rows to match the bucketing. The rebalance hint lets Spark split skewed partitions."""
        return rows.hint("rebalance", self.notes["n_buckets"], "symbol")

    def write_delivered(
        self,
        name: str,
        rows: DataFrame,
        replaced_buckets: PartitionIds = None,
        without: DataFrame | None = None,
    ) -> list[str]:
        """Deduplicate source rows, write them by bucket, and return the new directories.

        A non-skewed symbol is shuffled once, to its bucket's task. A skewed symbol can have any number of
        distinct prices, so it is range-partitioned, and each range adds a file to its bucket.

        Symbols in ``without`` are filtered out first, which takes an extra shuffle if there are too many to
        broadcast. Like the shuffles for skewed symbols, it may need as many tasks as there are buckets.
        """

        def drop_excluded(df: DataFrame) -> DataFrame:
            return df if without is None else df.join(without, "symbol", "left_anti")

        non_skewed, skewed, n_rows = split_skewed_symbols(rows)
        self.choose_buckets(n_rows)
        deduped = merge_duplicates(
            drop_excluded(non_skewed).repartition(self.notes["n_buckets"], "symbol")
        )
        if skewed is not None:
            ranges = merge_duplicates(drop_excluded(skewed)).repartitionByRange(
                "symbol", "trade_date", "adj_close"
            )
            deduped = deduped.unionByName(ranges)
        with (
            small_file_splits(self.spark),
            size_at_most(
                self.spark,
                "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                MAX_SPLIT_BYTES,
            ),
            setting_at_least(
                self.spark, "spark.sql.shuffle.partitions", self.notes["n_buckets"]
            ),
        ):
            return self.write_buckets(name, deduped, replaced_buckets)

    def select(self, symbols: DataFrame) -> SymbolSelection:
        materialized = materialize_to_scratch(
            symbols.select("symbol").distinct(), "selected-symbols"
        )
        buckets = materialized.select(self.bucket_of("symbol")).distinct().collect()
        return SymbolSelection(
            broadcast_if_small(materialized), sorted(bucket for (bucket,) in buckets)
        )

    def drop_overruled(self, rows: DataFrame) -> DataFrame:
        """Drop source quotes (flagged by ``is_quote``) that are superseded by a correction message."""
        if "messages" not in self.tables:
            return rows
        keys = broadcast_if_small(
            self.read("messages", "ticker string, trade_date date")
        )
        keys = keys.select(
            F.col("ticker").alias("symbol"), "trade_date", F.lit(True).alias("is_quote")
        )
        return rows.join(keys, keys.columns, "left_anti")

    def corrected_rows(self) -> DataFrame:
        """Return the rows upserted by the stored correction messages, with ``n_copies`` set to 1."""
        upserts = corrections.read_latest_messages(self, "messages").filter(
            F.col("is_present")
        )
        n_copies = F.lit(1).cast("long").alias("n_copies")
        return upserts.select(
            F.col("ticker").alias("symbol"), "trade_date", "adj_close", n_copies
        )

    def in_period(self, rows: DataFrame) -> DataFrame:
        return rows.filter(
            F.col("trade_date").between(self.study.start, self.study.end)
        )

    def delivered_rows(self) -> DataFrame:
        """Read the study period's rows from the source files, with ``n_copies`` and corrections applied."""
        quotes = self.read_input("eod_quotes", schemas.QUOTES)
        indices = self.read_input("eod_indices", schemas.INDICES)
        if "index_bars" in self.tables:
            downloaded = self.read("index_bars", INDEX_BARS_SCHEMA).filter(
                F.col("file_id").isNotNull()
            )
            downloaded = downloaded.join(indices, ["symbol", "trade_date"], "left_anti")
            indices = indices.unionByName(downloaded.select(indices.columns))

        rows = screening.build_counted_rows(quotes, indices, self.study)
        if "messages" in self.tables:
            rows = self.drop_overruled(
                rows.withColumn("is_quote", F.col("n_copies") > 0)
            ).drop("is_quote")
            rows = rows.unionByName(self.in_period(self.corrected_rows()))
        return rows

    def list_symbols(self, exclusions: DataFrame, append: bool = False) -> DataFrame:
        """Write or append screening results to the ``exclusions`` table, and return the written rows."""
        self.notes["period"] = [str(self.study.start), str(self.study.end)]
        return self.write(
            "exclusions", exclusions.withColumn("origin", F.lit("screen")), append
        )

    def finish_list(self) -> None:
        """Append any missing manual exclusions, and validate that ``symbol`` is unique."""
        if "hand_exclusions" in self.tables:
            manual = self.read("hand_exclusions", EXCLUSIONS_SCHEMA).withColumn(
                "origin", F.lit("hand")
            )
            self.write(
                "exclusions",
                manual.join(self.exclusions(), "symbol", "left_anti"),
                append=True,
            )
        schemas.require_unique_key(self.exclusions(), ["symbol"], "the exclusion list")

    def exclusions(self) -> DataFrame:
        return self.read("exclusions", EXCLUSIONS_SCHEMA)

    def start_anew(self) -> DataFrame:
        """Reset the incremental quote ingestion state, and return the source rows for a full rebuild."""
        for name in ("quote_files", "quotes", "symbol_totals"):
            self.tables.pop(name, None)
        return self.delivered_rows()

    def screen(self, rows: DataFrame) -> None:
        """Overwrite the exclusions with incomplete tickers, then append outliers. Both share one shuffle.

        Skewed symbols are pre-aggregated to daily min and max prices, so no task sorts all of their rows.
        """
        non_skewed, skewed, n_rows = split_skewed_symbols(rows)
        partitioned = non_skewed.repartition(estimate_num_tasks(rows, n_rows), "symbol")
        exclusions = screening.find_exclusions(
            partitioned, self.calendar, self.study, gathered=True
        )
        if skewed is not None:
            exclusions = exclusions.unionByName(
                screening.find_exclusions(skewed, self.calendar, self.study)
            )
        with small_file_splits(self.spark):
            exclusions = materialize_to_scratch(exclusions, "findings")
        is_outlier = F.col("reason") == screening.outlier_reason(self.study)
        self.list_symbols(exclusions.filter(~is_outlier))
        self.list_symbols(exclusions.filter(is_outlier), append=True)
        self.finish_list()

    def unlisted_prices(self, rows: DataFrame) -> DataFrame:
        prices = rows.join(
            broadcast_if_small(self.exclusions().select("symbol")),
            "symbol",
            "left_anti",
        )
        return prices.select("symbol", "trade_date", "adj_close").distinct()

    def write_prices(self, rows: DataFrame) -> None:
        """Write the ``prices`` snapshot: deduplicated prices for all non-excluded symbols."""
        excluded = broadcast_if_small(self.exclusions().select("symbol"))
        self.write_delivered(
            "prices", rows.select("symbol", "trade_date", "adj_close"), without=excluded
        )

    def write_returns(self, selection: SymbolSelection | None = None) -> None:
        """Write the ``returns`` snapshot from the stored prices, for all symbols or the selected ones."""
        with self.bucketed(
            "prices", PRICES_SCHEMA, selection and selection.buckets
        ) as prices:
            if selection:
                prices = prices.join(selection.symbols, "symbol", "left_semi")
            pairs = screening.pair_prices(prices, self.calendar)
            self.replace_symbols(
                "returns", pairs.select("symbol", "trade_date", "ret"), selection
            )

    def replace_symbols(
        self, snapshot: str, rows: DataFrame, selection: SymbolSelection | None
    ) -> None:
        """Overwrite the selected symbols with ``rows``, or the whole snapshot if ``selection`` is None."""
        if selection is None:
            self.write_buckets(snapshot, rows)
        elif selection.buckets:
            with self.bucketed(
                snapshot, SNAPSHOT_SCHEMAS[snapshot], selection.buckets
            ) as existing:
                unchanged = existing.join(selection.symbols, "symbol", "left_anti")
                self.write_buckets(
                    snapshot, unchanged.unionByName(rows), selection.buckets
                )

    def drop_symbols(self, snapshot: str, selection: SymbolSelection) -> None:
        """Delete the selected symbols by rewriting their buckets.

        Each task sorts its output and bucket size is unbounded, so a task reads only a few files.
        """
        if selection.buckets:
            existing = self.read(
                snapshot, SNAPSHOT_SCHEMAS[snapshot], selection.buckets
            )
            remaining = existing.join(selection.symbols, "symbol", "left_anti")
            with small_file_splits(self.spark):
                self.write_buckets(snapshot, remaining, selection.buckets)

    def build(self, with_returns: bool = True) -> None:
        """Screen the source rows, refresh the snapshots in dependency order, and publish them."""
        rows = self.start_anew()
        self.screen(rows)
        self.write_prices(rows)
        if with_returns:
            self.write_returns()
        self.publish()

    def build_first_pass(self) -> SymbolSelection:
        """Write both snapshots without incomplete tickers, then add return outliers to the exclusions.

        This preserves the outlier returns for auditing. A symbol's returns depend only on its own prices,
        so the required follow-up refresh just drops the outliers and cannot produce new ones.
        """
        rows = self.start_anew()
        self.list_symbols(
            screening.find_incomplete(rows, "symbol", self.calendar, self.study)
        )
        self.write_prices(rows)
        self.write_returns()
        outlier_returns = self.read("returns", RETURNS_SCHEMA).filter(
            F.col("ret") > self.study.max_return
        )
        reason = F.lit(screening.outlier_reason(self.study)).alias("reason")
        outliers = self.list_symbols(
            outlier_returns.select("symbol", reason).distinct(), append=True
        )
        self.finish_list()
        manual = self.read("hand_exclusions", EXCLUSIONS_SCHEMA)
        return self.select(
            outliers.select("symbol").unionByName(manual.select("symbol"))
        )

    def export(self, name: str) -> DataFrame:
        """Export ``daily_prices``, ``monthly_prices`` or ``daily_returns`` from its snapshot."""
        frequency, snapshot = name.split("_")
        rows = self.read(snapshot, SNAPSHOT_SCHEMAS[snapshot])
        base_path = f"{self.folder}/export_{name}"
        return export_snapshot(
            rows, self.calendar, self.study, base_path, frequency == "monthly"
        )

    def export_all(self) -> dict[str, DataFrame]:
        """Write all three exports concurrently, since they are independent of each other."""
        names = ["daily_prices", "monthly_prices", "daily_returns"]
        with ThreadPoolExecutor() as pool:
            return dict(zip(names, pool.map(self.export, names)))


def register_tables(store: Store, database: str) -> None:
    """Register the published tables in the Spark catalog as ``exclusions``, ``prices`` and ``returns``."""
    for name, schema in {"exclusions": EXCLUSIONS_SCHEMA, **SNAPSHOT_SCHEMAS}.items():
        if name in store.tables:
            n_buckets = store.notes["n_buckets"] if name in SNAPSHOT_SCHEMAS else None
            root = f"{store.folder}/{name}"
            folders = store.folders(name)
            catalog.publish_view(
                store.spark, database, name, schema, root, folders, n_buckets
            )


def register_warehouse(
    spark: SparkSession, out_dir: str, database: str = "default"
) -> None:
    """Register an existing warehouse's tables in a database. Later jobs keep the entries up to date.

    Spark's default catalog is in-memory, so each new application must call this again.
    """
    store = Store(spark, out_dir)
    if "exclusions" not in store.tables:
        raise FileNotFoundError(f"{out_dir} holds no warehouse")
    register_tables(store, database)
    if store.notes.get("database") != database:
        store.notes["database"] = database
        store.publish()


def export_snapshot(
    snapshot: DataFrame,
    calendar: DataFrame,
    study: Study,
    base_path: str,
    month_ends_only: bool = False,
) -> DataFrame:
    """Write a snapshot's trading-day rows as Parquet and CSV, and return the rows read back from the CSV.

    The anchor date is always included. A day with no data is exported as a date-only placeholder row,
    so consumers see every day. The calendar must have the columns from ``add_trading_day_columns``.
    """
    spark = snapshot.sparkSession
    flag = F.col("eom" if month_ends_only else "trading")
    anchor = spark.range(1, numPartitions=1).select(
        F.lit(study.anchor).alias("trade_date")
    )
    days = (
        calendar.filter((flag == 1) & (F.col("cal_date") != study.anchor))
        .select(F.col("cal_date").alias("trade_date"))
        .unionByName(anchor)
    )

    # Avoid a left join from the days, which would shuffle the whole snapshot by date.
    matched_rows = snapshot.join(F.broadcast(days), "trade_date", "left_semi").select(
        *snapshot.columns
    )
    missing_days = days.join(
        F.broadcast(snapshot.select("trade_date").distinct()), "trade_date", "left_anti"
    )
    export = matched_rows.unionByName(missing_days, allowMissingColumns=True)

    table_path = next_version_path(spark, base_path)
    csv_path = next_version_path(spark, f"{base_path}_csv")
    export.write.parquet(table_path)
    materialized = spark.read.schema(export.schema).parquet(table_path)
    materialized.write.csv(csv_path, **schemas.CSV_WRITE_OPTIONS)
    return spark.read.csv(csv_path, export.schema, **schemas.CSV_READ_OPTIONS)


def count_rows_per_symbol(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per symbol found in any of the tables, with a row count column for each table."""
    combined = None
    for name, df in tables.items():
        tagged = df.filter(F.col("symbol").isNotNull()).select(
            "symbol", F.lit(name).alias("table")
        )
        combined = tagged if combined is None else combined.unionByName(tagged)
    return combined.groupBy("symbol").agg(
        *[F.count_if(F.col("table") == name).alias(name) for name in tables]
    )


def exclusion_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Write the ``exclusions`` table: incomplete tickers first, then outliers."""
    warehouse = Warehouse(spark, data_dir, out_dir, study)
    warehouse.screen(warehouse.start_anew())
    warehouse.publish()
    return warehouse.exclusions()


def exclusion_list_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Merge screening results into ``standing_exclusions``, which is seeded from the manual exclusion list.

    This job also screens indices for completeness. The merge is insert-only, so existing entries are
    never updated. ``origin`` records which source added each symbol.
    """
    warehouse = Warehouse(spark, data_dir, out_dir, study)
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )
    prior = spark.read.schema(schemas.PRIOR_EXCLUSIONS).parquet(
        f"{data_dir}/prior_exclusions.parquet"
    )

    table_name = "standing_exclusions"
    table_schema = f"{EXCLUSIONS_SCHEMA}, origin string"
    for origin, entries in (
        ("prior", prior.withColumnRenamed("ticker", "symbol")),
        (
            "screen",
            screening.find_exclusions(
                warehouse.delivered_rows(), warehouse.calendar, study
            ),
        ),
        (
            "index_screen",
            screening.find_incomplete(indices, "symbol", warehouse.calendar, study),
        ),
    ):
        new_entries = entries.join(
            warehouse.read(table_name, table_schema), "symbol", "left_anti"
        )
        warehouse.write(
            table_name, new_entries.withColumn("origin", F.lit(origin)), append=True
        )
    merged = warehouse.read(table_name, table_schema)
    schemas.require_unique_key(merged, ["symbol"], "the standing exclusion list")
    warehouse.publish()
    return merged


def clean_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Refresh the exclusions, then the ``prices`` snapshot: deduplicated prices of non-excluded symbols."""
    warehouse = Warehouse(spark, data_dir, out_dir, study)
    warehouse.build(with_returns=False)
    return warehouse.read("prices", PRICES_SCHEMA)


def calendar_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Refresh the exclusions and the ``prices`` snapshot, then derive the ``returns`` snapshot from it."""
    warehouse = Warehouse(spark, data_dir, out_dir, study)
    warehouse.build()
    return warehouse.read("returns", RETURNS_SCHEMA)


def export_daily_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Refresh the price snapshot and export it for every trading day."""
    warehouse = Warehouse(spark, data_dir, out_dir, study)
    warehouse.build(with_returns=False)
    return warehouse.export("daily_prices")


def export_monthly_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Refresh the price snapshot and export it for each month's last trading day."""
    warehouse = Warehouse(spark, data_dir, out_dir, study)
    warehouse.build(with_returns=False)
    return warehouse.export("monthly_prices")


def export_daily_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Refresh both snapshots and export the returns for every trading day."""
    warehouse = Warehouse(spark, data_dir, out_dir, study)
    warehouse.build()
    return warehouse.export("daily_returns")


def summarize_exports_by_day(exported: DataFrame) -> DataFrame:
    """Compute row, distinct symbol and non-null value counts, and min and max values, per export and day.

    A plain distinct count would shuffle every row. Instead, a single scan computes the daily aggregates
    and a bitmap of each symbol's dates, with one row per 64 days. Symbol counts come from the set bits.
    """
    group_keys = ["export_name", "span"]
    aggregated = (
        exported.withColumn("span", day_bucket("trade_date"))
        .withColumn("day", F.col("trade_date"))
        .groupingSets(
            [[*group_keys, "day"], [*group_keys, "symbol"]],
            *group_keys,
            "day",
            "symbol",
        )
        .agg(
            day_bitmap("trade_date").alias("bits"),
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )

    def daily_metric(col_name: str) -> Column:
        return F.when(F.col("day").isNotNull(), F.col(col_name))

    return (
        aggregated.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.bit_get("bits", "bit") == 1)
        .groupBy(
            "export_name",
            F.date_from_unix_date(F.col("span") * 64 + F.col("bit")).alias(
                "trade_date"
            ),
        )
        .agg(
            F.sum(daily_metric("n_rows")).alias("n_rows"),
            F.count("symbol").alias("n_symbols"),
            F.sum(daily_metric("n_values")).alias("n_values"),
            F.min(daily_metric("min_value")).alias("min_value"),
            F.max(daily_metric("max_value")).alias("max_value"),
        )
    )


def snapshot_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Export the stored snapshots without refreshing them, and return a daily summary of the CSV files.

    Only the calendar is read from ``data_dir``, unless ``out_dir`` has no snapshots yet.
    """
    warehouse = Warehouse(spark, data_dir, out_dir, study)
    if "returns" not in warehouse.tables:
        warehouse.build()

    exported = None
    for name, rows in warehouse.export_all().items():
        rows = rows.toDF("symbol", "trade_date", "value").withColumn(
            "export_name", F.lit(name)
        )
        exported = rows if exported is None else exported.unionByName(rows)
    return summarize_exports_by_day(exported)


def read_symbol(store: Store, snapshot: str, symbol: str) -> DataFrame:
    """Read one symbol from a snapshot, scanning only its bucket and the Parquet pages that contain it."""
    (bucket,) = (
        store.spark.range(1, numPartitions=1)
        .select(store.bucket_of(F.lit(symbol)))
        .first()
    )
    return store.read(snapshot, SNAPSHOT_SCHEMAS[snapshot], [bucket]).filter(
        F.col("symbol") == symbol
    )


def look_up_symbol(spark: SparkSession, out_dir: str, symbol: str) -> DataFrame:
    """Return one symbol's rows from both snapshots, numbered per snapshot by date and then ``amount``."""
    store, result = Store(spark, out_dir), None
    if "prices" not in store.tables:
        raise FileNotFoundError(f"{out_dir} holds no snapshots")
    for name in SNAPSHOT_SCHEMAS:
        rows = read_symbol(store, name, symbol).toDF("symbol", "trade_date", "amount")
        numbered = number_rows(
            rows, ["trade_date", F.asc_nulls_last("amount")], rows.count()
        )
        numbered = numbered.withColumn("snapshot_name", F.lit(name))
        result = numbered if result is None else result.unionByName(numbered)
    return result.select(
        "snapshot_name",
        "symbol",
        F.col("position").alias("place"),
        "trade_date",
        "amount",
    )


def snapshot_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Spot-check the snapshots: look up the benchmark, the most widely held stock, and an excluded outlier.

    The snapshots are built first if ``out_dir`` has none.
    """
    warehouse = Warehouse(spark, data_dir, out_dir, study)
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    if "returns" not in warehouse.tables:
        warehouse.build()

    most_held = (
        members.groupBy("symbol")
        .agg(F.count_distinct("portfolio_id").alias("n_holders"))
        .join(
            warehouse.read("prices", PRICES_SCHEMA).select("symbol").distinct(),
            "symbol",
            "left_semi",
        )
        .join(indices, "symbol", "left_anti")
        .orderBy(F.desc("n_holders"), "symbol")
    )
    outliers = (
        warehouse.exclusions()
        .filter(F.col("reason") == screening.outlier_reason(study))
        .orderBy("symbol")
    )

    result = look_up_symbol(spark, warehouse.folder, study.benchmark)
    for symbol in {row.symbol for row in most_held.take(1) + outliers.take(1)} - {
        study.benchmark
    }:
        result = result.unionByName(look_up_symbol(spark, warehouse.folder, symbol))
    return result


def snapshot_refresh_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Report each symbol's exclusion status and snapshot row counts at each stage of outlier removal.

    Stage 1 adds the outliers to the exclusions, stage 2 refreshes the prices and stage 3
    refreshes the returns. Each snapshot stays stale until it is refreshed.
    """
    warehouse = Warehouse(spark, data_dir, out_dir, study)

    def count_stage_rows(stage: int) -> DataFrame:
        tables = {
            "listed": warehouse.exclusions(),
            "price_rows": warehouse.read("prices", PRICES_SCHEMA),
            "return_rows": warehouse.read("returns", RETURNS_SCHEMA),
        }
        return count_rows_per_symbol(tables).withColumn("stage", F.lit(stage))

    outliers = warehouse.build_first_pass()
    stage_counts = count_stage_rows(1)
    initial_symbols = stage_counts.filter(F.col("price_rows") > 0).select("symbol")
    for stage, snapshot in enumerate(SNAPSHOT_SCHEMAS, 2):
        warehouse.drop_symbols(snapshot, outliers)
        stage_counts = stage_counts.unionByName(count_stage_rows(stage))
    warehouse.publish()
    return stage_counts.join(initial_symbols, "symbol").select(
        "stage",
        "symbol",
        (F.col("listed") > 0).alias("excluded"),
        "price_rows",
        "return_rows",
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Validate the inputs, build the full warehouse, and return a per-symbol summary."""
    warehouse = Warehouse(spark, data_dir, out_dir, study)
    quotes = spark.read.parquet(f"{data_dir}/eod_quotes.parquet")
    indices = spark.read.parquet(f"{data_dir}/eod_indices.parquet")
    calendar = spark.read.parquet(f"{data_dir}/custom_calendar.parquet")

    schemas.require_columns(quotes, schemas.QUOTES, "eod_quotes")
    schemas.require_columns(indices, schemas.INDICES, "eod_indices")
    schemas.require_columns(calendar, schemas.CALENDAR, "custom_calendar")
    schemas.require_unique_key(indices, ["symbol", "trade_date"], "eod_indices")
    schemas.require_unique_key(calendar, ["cal_date"], "custom_calendar")
    warehouse.write("calendar", complete_calendar(calendar, study))

    outliers = warehouse.build_first_pass()
    for snapshot in SNAPSHOT_SCHEMAS:
        warehouse.drop_symbols(snapshot, outliers)
    warehouse.publish()
    warehouse.export_all()

    tables = {"price_rows": warehouse.read("prices", PRICES_SCHEMA)}
    for count_col, table_name in (
        ("daily_export_rows", "export_daily_prices"),
        ("monthly_export_rows", "export_monthly_prices"),
        ("return_export_rows", "export_daily_returns"),
    ):
        path = latest_version_path(spark, f"{warehouse.folder}/{table_name}")
        tables[count_col] = spark.read.schema("symbol string").parquet(path)
    returns = warehouse.read("returns", RETURNS_SCHEMA).groupBy("symbol")

    # Every symbol in the study period is either in the price snapshot or excluded.
    count_cols = ["price_rows", "return_rows", *list(tables)[1:]]
    return (
        count_rows_per_symbol(tables)
        .join(
            returns.agg(
                F.count("*").alias("return_rows"), F.max("ret").alias("max_ret")
            ),
            "symbol",
            "left",
        )
        .join(warehouse.exclusions(), "symbol", "full")
        .fillna(0, count_cols)
        .select("symbol", "reason", *count_cols, "max_ret")
    )


def live_price_view(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Create live price views, and return the prices of the benchmark and all portfolio members.

    Registers the temporary views ``period_quotes``, ``period_indices`` and ``live_prices``, which is
    their union without the manual exclusions. They are deliberately defined in SQL: Spark re-lists
    the files of a SQL view on every query, whereas a DataFrame-backed view keeps its original
    file listing and would miss new files.
    """
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )

    escaped_dir = data_dir.replace("`", "``")
    for view_name, table_name, symbol_col in (
        ("period_quotes", "eod_quotes", "ticker"),
        ("period_indices", "eod_indices", "symbol"),
    ):
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY VIEW {view_name} AS
            SELECT {symbol_col} AS symbol, trade_date,
                   CASE WHEN abs(adj_close) < double('infinity') THEN adj_close END AS adj_close
            FROM parquet.`{escaped_dir}/{table_name}.parquet`
            WHERE trade_date BETWEEN DATE '{study.start}' AND DATE '{study.end}'
        """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW live_prices AS
        SELECT symbol, trade_date, adj_close
        FROM (SELECT * FROM period_quotes UNION SELECT * FROM period_indices)
        LEFT ANTI JOIN parquet.`{escaped_dir}/prior_exclusions.parquet` ON symbol = ticker
    """)

    benchmark = spark.range(1, numPartitions=1).select(
        F.lit(study.benchmark).alias("symbol")
    )
    lookup_symbols = members.select("symbol").unionByName(benchmark).distinct()
    return spark.table("live_prices").join(lookup_symbols, "symbol", "left_semi")
