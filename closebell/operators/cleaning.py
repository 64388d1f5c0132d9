"""Clean raw prices into one return per series and trading day for analysis.

The steps are: union stocks and indices, keep the nearly complete series, average conflicting
prices, align to the calendar, forward-fill short gaps, compute returns, and drop every series
with a return above the limit. All performance, risk and portfolio jobs start from the result.

The warehouse (``closebell.operators.screening``) defines returns differently: it never fills a gap.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import deterministic_mean, finite_or_null
from closebell.functions.partitioning import (
    ROWS_PER_TASK,
    find_skewed_symbols,
    estimate_num_tasks,
)
from closebell.sources import schemas
from closebell.sources.calendars import build_day_index, trading_days
from closebell.sources.folders import (
    ensure_checkpoint_dir,
    latest_version_path,
    next_version_path,
    new_scratch_path,
)
from closebell.study import Study

# day_no is the 1-based index of the study day, and days_left is the number of days after it.
CLEAN_RETURNS_SCHEMA = (
    "symbol string, trade_date date, day_no int, days_left int, ret double"
)

# Settings that affect the cleaned returns. They are stored as metadata and validated on every read.
CLEANING_SETTINGS = (
    "start end anchor benchmark benchmark_base min_complete max_gap max_return monthly"
)

# Maximum number of price rows a single task can handle if they all belong to one symbol.
MAX_ROWS_PER_TASK = 5_000_000


def union_prices(
    quotes: DataFrame, indices: DataFrame, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Stock and index rows as (symbol, trade_date, adj_close), repeats included.

    This is the library's one definition of a usable price row. Rows without a symbol or date are
    left out, and non-finite prices become null. Symbols are never trimmed or folded, because real
    tickers can differ by case alone.
    """
    stocks = quotes.select(F.col("ticker").alias("symbol"), "trade_date", "adj_close")
    date_filter = (
        F.col("trade_date").between(*date_range)
        if date_range
        else F.col("trade_date").isNotNull()
    )
    return (
        stocks.unionByName(indices.select("symbol", "trade_date", "adj_close"))
        .filter(F.col("symbol").isNotNull() & date_filter)
        .withColumn("adj_close", finite_or_null("adj_close"))
    )


def average_by_day(
    rows: DataFrame, required_rows: int, fits_one_task: bool = False
) -> DataFrame:
    """Aggregate prices to one row per symbol and date, partitioned by symbol and sorted by date.

    ``n_rows`` and ``n_missing`` count a day's distinct and null prices, and ``price`` is their
    mean, or null if any is null. ``complete`` flags series with at least ``required_rows`` rows, and
    ``is_first`` marks each series' earliest date.

    Skewed symbols are deduplicated and pre-aggregated map-side, so neither a fund repeated in every
    delivery nor a day with very many prices overloads a task. That costs two shuffles, so other symbols
    are aggregated after the repartition by symbol, as are all symbols if ``fits_one_task`` is set.
    The window runs on one row per symbol and day. The sum is exact, so the mean is bit-identical on
    both paths, regardless of row order.
    """
    price = F.col("adj_close")
    n_rows = F.count("*")
    group_keys = ["symbol", "trade_date"]
    agg_exprs = {
        "n_rows": n_rows,
        "n_missing": n_rows - F.count(price),
        "price": F.when(F.count(price) == n_rows, deterministic_mean(price)),
    }
    aliased_aggs = [expr.alias(name) for name, expr in agg_exprs.items()]
    if fits_one_task:
        daily_prices = (
            rows.distinct().repartition("symbol").groupBy(group_keys).agg(*aliased_aggs)
        )
    else:
        n_input_rows, skewed_symbols = find_skewed_symbols(
            rows, "symbol", MAX_ROWS_PER_TASK // 100
        )
        is_skewed = F.col("symbol").isNotNull() & F.col("symbol").isin(skewed_symbols)
        skewed_daily_prices = (
            rows.filter(is_skewed).distinct().groupBy(group_keys).agg(*aliased_aggs)
        )
        # Each task aggregates twice, so target half the usual rows per task.
        daily_prices = (
            rows.filter(~is_skewed)
            .unionByName(skewed_daily_prices, allowMissingColumns=True)
            .repartition(
                estimate_num_tasks(rows, n_input_rows, ROWS_PER_TASK // 2), "symbol"
            )
            .distinct()
            .groupBy(group_keys)
            .agg(
                *[
                    F.coalesce(F.max(name), expr).alias(name)
                    for name, expr in agg_exprs.items()
                ]
            )
        )

    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    full_series_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_prices.withColumns(
        {
            "complete": F.sum("n_rows").over(full_series_window) >= required_rows,
            "is_first": F.row_number().over(symbol_window) == 1,
        }
    )


def load_daily_prices(
    spark: SparkSession, data_dir: str, study: Study
) -> tuple[DataFrame, list[date]]:
    """Return daily average prices from the anchor date on (including the benchmark base) and the study days."""
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )

    days = trading_days(calendar, study, month_ends_only=study.monthly)
    prices = union_prices(quotes, indices, (study.anchor, study.end)).withColumn(
        "is_base", F.lit(False)
    )
    if study.monthly:
        prices = prices.filter(F.col("trade_date").isin([study.anchor, *days]))

    # Flag the base row so it survives deduplication if the source tables contain an identical row.
    if study.benchmark_base is not None:
        benchmark_base = spark.range(1, numPartitions=1).select(
            F.lit(study.benchmark).alias("symbol"),
            F.lit(study.anchor).alias("trade_date"),
            F.lit(float(study.benchmark_base)).alias("adj_close"),
            F.lit(True).alias("is_base"),
        )
        prices = prices.unionByName(benchmark_base)

    # This count reads only the Parquet footers, not column data.
    n_rows = quotes.select().union(indices.select()).count()
    return (
        average_by_day(
            prices, study.required_rows(len(days)), n_rows <= MAX_ROWS_PER_TASK
        ),
        days,
    )


def align_and_fill(
    daily_prices: DataFrame, days: list[date], study: Study
) -> DataFrame:
    """Compute the price and return for each complete series and day, including the anchor date.

    ``origin`` indicates whether ``adj_close`` is observed, filled or missing. A gap is forward-filled
    entirely or not at all, and leading gaps are never filled. ``kept`` indicates whether all returns
    of the series are within the limit.

    Missing days are generated by exploding the range from each observation up to the next. This avoids
    a join to a symbol-by-day grid, so it needs no shuffle or sort beyond that of the daily prices.
    """
    n_days = len(days)
    day_index = F.broadcast(build_day_index(daily_prices.sparkSession, days, study))
    price = F.col("price")
    observed_day_no = F.col("seen_no")
    day_no = F.col("day_no")

    # Keep each series' first row even if it is not an observation: it generates the leading missing days.
    observations = (
        daily_prices.filter(F.col("complete"))
        .join(day_index, "trade_date", "left")
        .withColumn("seen_no", F.when(price.isNotNull(), day_no))
        .filter(observed_day_no.isNotNull() | F.col("is_first"))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    gap_before = observed_day_no - F.lag(observed_day_no).over(symbol_window) - 1
    prev_price = F.when(gap_before <= study.max_gap, F.lag(price).over(symbol_window))
    day_ranges = observations.withColumns(
        {
            "first_no": F.when(F.col("is_first"), 0).otherwise(observed_day_no),
            "last_no": F.coalesce(
                F.lead(observed_day_no).over(symbol_window) - 1, F.lit(n_days)
            ),
            "seen_ret": F.try_divide(price, prev_price) - 1,
        }
    )

    # Filled days have no price change, so the return screen only needs the observed days.
    max_ret = F.max("seen_ret").over(Window.partitionBy("symbol"))
    screened = day_ranges.withColumn(
        "kept", F.coalesce(max_ret <= study.max_return, F.lit(True))
    )

    is_observed = day_no == observed_day_no
    is_filled = (day_no > observed_day_no) & (
        F.col("last_no") - observed_day_no <= study.max_gap
    )
    return (
        screened.withColumn("day_no", F.explode(F.sequence("first_no", "last_no")))
        .drop("trade_date")
        .join(day_index, "day_no")
        .select(
            "symbol",
            "trade_date",
            "day_no",
            (n_days - day_no).alias("days_left"),
            F.when(is_observed, "observed")
            .when(is_filled, "filled")
            .otherwise("missing")
            .alias("origin"),
            F.when(is_observed | is_filled, price).alias("adj_close"),
            F.when(is_observed, F.col("seen_ret"))
            .when(is_filled & (price != 0), 0.0)
            .alias("ret"),
            "kept",
        )
    )


def cleaning_settings(study: Study) -> dict[str, object]:
    """Return the settings that affect cleaned returns, serialised for Parquet column metadata."""
    settings = {name: getattr(study, name) for name in CLEANING_SETTINGS.split()}
    return {
        name: value if isinstance(value, int | float) else str(value)
        for name, value in settings.items()
    }


def clean_returns(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Return the input of the analysis jobs: one ``CLEAN_RETURNS_SCHEMA`` row per retained series and day.

    Rows are read from ``study.stored_returns`` if set, and computed from the raw tables otherwise.
    Stored returns cleaned with different settings raise ValueError. Every series has exactly one
    row per day, so work per symbol is bounded by the calendar.
    """
    if study.stored_returns:
        path = latest_version_path(spark, study.stored_returns)
        if path is None:
            raise FileNotFoundError(
                f"{study.stored_returns} holds no finished table of returns"
            )
        stored_returns = spark.read.parquet(path)
        metadata = stored_returns.schema["ret"].metadata
        for name, value in cleaning_settings(study).items():
            if metadata.get(name) != value:
                raise ValueError(
                    f"{path} was cleaned with {name}={metadata.get(name)}, not {value}"
                )
        return stored_returns

    daily_prices, days = load_daily_prices(spark, data_dir, study)
    return (
        align_and_fill(daily_prices, days, study)
        .filter(F.col("kept") & (F.col("day_no") > 0))
        .select("symbol", "trade_date", "day_no", "days_left", "ret")
    )


def collect_return_vectors(returns: DataFrame) -> DataFrame:
    """Collect each symbol's returns into a date-ordered ``rets`` array, including nulls.

    The result is checkpointed because matrix jobs read it several times.
    """
    ensure_checkpoint_dir(returns.sparkSession)
    sorted_returns = F.sort_array(F.collect_list(F.struct("day_no", "ret")))
    return (
        returns.groupBy("symbol").agg(sorted_returns["ret"].alias("rets")).checkpoint()
    )


def filled_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Run the cleaning job, write the result to the ``filled_returns`` table and return it.

    Point ``Study.stored_returns`` at the table to reuse one run across analysis jobs.
    """
    out_dir = out_dir or new_scratch_path(spark, "cleaning")
    returns = clean_returns(spark, data_dir, replace(study, stored_returns=None))

    path = next_version_path(spark, f"{out_dir}/filled_returns")
    returns.withMetadata("ret", cleaning_settings(study)).write.parquet(path)
    return (
        spark.read.schema(CLEAN_RETURNS_SCHEMA)
        .parquet(path)
        .select("symbol", "trade_date", "ret")
    )


def monthly_returns(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Run the cleaning job on month ends, evaluating completeness, gaps and the return limit by month."""
    month_end_study = replace(study, monthly=True, stored_returns=None)
    return clean_returns(spark, data_dir, month_end_study).select(
        "symbol", "trade_date", "ret"
    )


def filled_price_panel(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the daily prices of each complete series, labelled as observed, filled or missing."""
    daily_prices, days = load_daily_prices(spark, data_dir, study)
    return align_and_fill(daily_prices, days, study).select(
        "symbol", "trade_date", "adj_close", "origin"
    )


def max_return_screen(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Report each complete series' maximum return, number of limit breaches and first breach date."""
    daily_prices, days = load_daily_prices(spark, data_dir, study)
    exceeds_limit = F.col("ret") > study.max_return
    return (
        align_and_fill(daily_prices, days, study)
        .groupBy("symbol")
        .agg(
            F.count("ret").alias("n_returns"),
            F.max("ret").alias("max_ret"),
            F.count_if(exceeds_limit).alias("n_over_limit"),
            F.min(F.when(exceeds_limit, F.col("trade_date"))).alias("first_over_date"),
        )
        .withColumn("kept", F.col("n_over_limit") == 0)
    )


def stale_price_runs(
    spark: SparkSession, data_dir: str, study: Study = Study(), min_days: int = 5
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive zero returns in each cleaned series.

    A stale feed passes both screens, and then looks like the safest asset to an optimiser.
    """
    # Gaps and islands: day number minus row number is constant across consecutive days.
    run_id = F.col("day_no") - F.row_number().over(
        Window.partitionBy("symbol").orderBy("day_no")
    )
    return (
        clean_returns(spark, data_dir, study)
        .filter(F.col("ret") == 0)
        .withColumn("run", run_id)
        .groupBy("symbol", "run")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count("*").alias("n_days"),
            (F.min("days_left") == 0).alias("ongoing"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("run")
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count the rows, missing values, series and dates remaining after each cleaning stage."""
    daily_prices, days = load_daily_prices(spark, data_dir, study)
    n_days = len(days)

    # Before alignment, series can cover different dates.
    pre_alignment_stages = F.array(
        F.lit("fetched"), F.when(F.col("complete"), "complete")
    )
    pre_alignment_counts = (
        daily_prices.withColumn("stage", F.explode(pre_alignment_stages))
        .groupBy("stage")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_missing").alias("n_missing"),
            F.count_if("is_first").alias("n_symbols"),
            F.count_distinct("trade_date").alias("n_dates"),
        )
    )

    # After alignment, every series has one row per date in each stage.
    is_return_missing = F.col("ret").isNull() & (F.col("day_no") > 0)
    aligned_stages = [
        F.struct(
            name.alias("stage"),
            F.lit(n_dates).alias("n_dates"),
            F.count_if(is_missing).alias("n_missing"),
        )
        for name, n_dates, is_missing in (
            (F.lit("aligned"), n_days + 1, F.col("origin") != "observed"),
            (F.lit("filled"), n_days + 1, F.col("origin") == "missing"),
            (F.lit("returns"), n_days, is_return_missing),
            (F.when(F.bool_and("kept"), "screened"), n_days, is_return_missing),
        )
    ]
    aligned_counts = (
        align_and_fill(daily_prices, days, study)
        .groupBy("symbol")
        .agg(F.array(aligned_stages).alias("stages"))
        .select(F.inline("stages"))
        .filter(F.col("n_dates") > 0)
        .groupBy("stage")
        .agg(
            F.sum("n_dates").alias("n_rows"),
            F.sum("n_missing").alias("n_missing"),
            F.count("*").alias("n_symbols"),
            F.max("n_dates").alias("n_dates"),
        )
    )

    stage_names = ["fetched", "complete", "aligned", "filled", "returns", "screened"]
    stages = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(stage_names)).alias("stage")
    )
    return stages.join(
        F.broadcast(pre_alignment_counts.unionByName(aligned_counts)), "stage", "left"
    ).fillna(0)


def sample_symbols(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Sample cleaned series without replacement by taking the lowest MD5 hashes of seed and symbol.

    Unlike a random generator, hashing gives the same sample for any row order and partitioning.
    """
    symbols = (
        clean_returns(spark, data_dir, study)
        .filter(F.col("day_no") == 1)
        .select("symbol")
    )
    sampled_symbols = (
        symbols.withColumn("ticket", F.md5(F.concat(F.lit(f"{study.seed}:"), "symbol")))
        .orderBy("ticket", "symbol")
        .limit(study.sample_size)
    )
    sample_rank = F.row_number().over(Window.orderBy("ticket", "symbol"))
    return sampled_symbols.select("symbol", sample_rank.alias("draw_no"), "ticket")


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Write the latest returns as a test set and the rest as a training set, and summarise both.

    The sets are the ``side=train`` and ``side=test`` partitions of the ``split_returns`` table.
    """
    out_dir = out_dir or new_scratch_path(spark, "split")
    split_label = F.when(F.col("days_left") < study.holdout_days, "test").otherwise(
        "train"
    )
    split_returns = clean_returns(spark, data_dir, study).select(
        "symbol", "trade_date", "ret", split_label.alias("side")
    )

    path = next_version_path(spark, f"{out_dir}/split_returns")
    split_returns.write.partitionBy("side").parquet(path)
    return (
        spark.read.schema(split_returns.schema)
        .parquet(path)
        .groupBy("symbol", "side")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.count("ret").alias("n_obs"),
            F.avg("ret").alias("mean_ret"),
        )
    )
