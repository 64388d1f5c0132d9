"""Profiling jobs for raw price data: coverage, data quality checks and summary statistics.

Quotes can be heavily skewed towards one ticker, so every job aggregates or limits its rows on the
map side before shuffling by symbol.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import finite_or_null
from closebell.operators.cleaning import union_prices
from closebell.sources import schemas
from closebell.sources.calendars import build_day_index, trading_days
from closebell.study import Study


def source_profile(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count rows, symbols and dates in the quotes, the indices and their deduplicated union.

    Each source is profiled in full (scope ``all``) and within the study period (scope ``period``).
    """
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )

    is_quote = F.col("is_quote")
    stock_prices = quotes.select(
        F.col("ticker").alias("symbol"),
        "trade_date",
        "adj_close",
        F.lit(True).alias("is_quote"),
    )
    index_prices = indices.select(
        "symbol", "trade_date", "adj_close", F.lit(False).alias("is_quote")
    )
    price_counts = (
        stock_prices.unionByName(index_prices)
        .groupBy("symbol", "trade_date", finite_or_null("adj_close").alias("adj_close"))
        .agg(
            F.count_if(is_quote).alias("quotes"), F.count_if(~is_quote).alias("indices")
        )
        .withColumn("in_period", F.col("trade_date").between(study.start, study.end))
        .withColumn("no_price", F.col("adj_close").isNull())
    )

    # Per-symbol and per-date subtotals are enough to compute the distinct counts.
    flag_cols = ["in_period", "no_price"]
    subtotals = price_counts.groupingSets(
        [[*flag_cols, "symbol"], [*flag_cols, "trade_date"]],
        *flag_cols,
        "symbol",
        "trade_date",
    ).agg(
        (F.grouping("symbol") == 1).alias("per_date"),
        F.sum("quotes").alias("quotes"),
        F.sum("indices").alias("indices"),
        F.count("*").alias("combined"),
    )
    sources = ["quotes", "indices", "combined"]
    scopes = ["all", "period"]
    per_date_count = F.when(F.col("per_date"), F.col("n"))
    profile = (
        subtotals.unpivot(
            [*flag_cols, "symbol", "trade_date", "per_date"], sources, "source", "n"
        )
        .withColumn("scope", F.explode(F.lit(scopes)))
        .filter((F.col("n") > 0) & ((F.col("scope") == "all") | F.col("in_period")))
        .groupBy("source", "scope")
        .agg(
            F.sum(per_date_count).alias("n_rows"),
            F.sum(F.when(F.col("no_price"), per_date_count)).alias("n_missing"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.count_distinct("trade_date").alias("n_dates"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )

    report_rows = (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(sources)).alias("source"))
        .withColumn("scope", F.explode(F.lit(scopes)))
    )
    return report_rows.join(F.broadcast(profile), ["source", "scope"], "left").fillna(0)


def yearly_coverage(
    spark: SparkSession, data_dir: str, days_per_year: int = 252
) -> DataFrame:
    """Return each year's quote count and the equivalent number of full price series, rounded down."""
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    return (
        quotes.filter(F.col("trade_date").isNotNull())
        .groupBy(F.year("trade_date").alias("y"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("full_series", F.floor(F.col("n_rows") / days_per_year))
    )


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickers, distinct quotes and cumulative distinct tickers per month.

    Only HyperLogLog sketches are shuffled, one pair per month and task. With 2^14 registers their
    standard error is 0.8%.
    """
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")

    # Tickers are hashed first because a sketch ignores the empty string.
    monthly_sketches = (
        quotes.filter(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull())
        .groupBy(F.year("trade_date").alias("y"), F.month("trade_date").alias("m"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("ticker"), 14).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64("ticker", "trade_date"), 14).alias("quotes"),
        )
    )
    cumulative_window = Window.orderBy("y", "m").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sketches = monthly_sketches.withColumn(
        "tickers_to_date", F.hll_union_agg("tickers").over(cumulative_window)
    )

    # Union each sketch with itself so the estimate depends only on its registers, not on insertion order.
    estimates = [
        F.hll_sketch_estimate(F.hll_union(name, name)).alias(f"est_{name}")
        for name in ("tickers", "quotes", "tickers_to_date")
    ]
    return sketches.select("y", "m", "n_rows", *estimates)


def ticker_completeness(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each ticker's date range, rows per trading day and completeness flag for the study period.

    Raw rows are counted, so duplicates and non-trading days can push the ratio above 1.
    """
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )

    n_days = len(trading_days(calendar, study))
    return (
        quotes.filter(
            F.col("ticker").isNotNull()
            & F.col("trade_date").between(study.start, study.end)
        )
        .groupBy("ticker")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count("*").alias("price_count"),
        )
        .withColumn("trading_days", F.lit(n_days).cast("bigint"))
        .withColumn("pct_complete", F.try_divide("price_count", "trading_days"))
        .withColumn("complete", F.col("price_count") >= study.required_rows(n_days))
    )


def quote_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that would violate a price table's primary key, not-null or length constraints."""
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")

    ticker = F.col("ticker")
    trade_date = F.col("trade_date")
    rules = {
        "null_ticker": ticker.isNull(),
        "null_date": trade_date.isNull(),
        "ticker_too_long": F.length(ticker) > schemas.MAX_SYMBOL_LENGTH,
        "duplicate_key": ticker.isNotNull()
        & trade_date.isNotNull()
        & (F.col("n_rows") > 1),
    }
    violations = F.array(
        [F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return (
        quotes.groupBy(ticker, trade_date)
        .agg(F.count("*").alias("n_rows"))
        .select(
            F.explode(violations).alias("broken_rule"), ticker, trade_date, "n_rows"
        )
        .filter(F.col("broken_rule").isNotNull())
    )


def ticker_variants(
    spark: SparkSession, data_dir: str, stray_share: float = 0.1
) -> DataFrame:
    """Find tickers that differ from a more common one only by case or surrounding whitespace.

    Jobs match tickers exactly, so a mistyped row is left out of its series. ``likely_stray`` flags
    variants with relatively few rows; the others tend to be valid tickers, such as preferred shares.
    """
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")

    ticker_counts = (
        quotes.filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "folded",
            F.upper(F.regexp_replace("ticker", r"\A[\s\p{Z}]+|[\s\p{Z}]+\z", "")),
        )
    )
    most_common = F.min(F.struct(-F.col("n_rows"), "ticker"))["ticker"]
    canonical_tickers = ticker_counts.groupBy("folded").agg(
        most_common.alias("usual_ticker"), F.max("n_rows").alias("usual_rows")
    )
    return (
        ticker_counts.join(canonical_tickers, "folded")
        .filter(F.col("ticker") != F.col("usual_ticker"))
        .withColumn("likely_stray", F.col("n_rows") / F.col("usual_rows") < stray_share)
        .drop("folded")
    )


def conflicting_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol and date with conflicting prices, and the mean price used by cleaning.

    A null price counts as a distinct version and makes the mean null.
    """
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )

    price_counts = (
        union_prices(quotes, indices)
        .groupBy("symbol", "trade_date", "adj_close")
        .count()
    )
    return (
        price_counts.groupBy("symbol", "trade_date")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("adj_close").alias("min_price"),
            F.max("adj_close").alias("max_price"),
            F.when(F.count("adj_close") == F.count("*"), F.avg("adj_close")).alias(
                "mean_price"
            ),
        )
        .filter(F.col("n_versions") > 1)
    )


def series_head_tail(spark: SparkSession, data_dir: str, n_rows: int = 6) -> DataFrame:
    """Return the first and last ``n_rows`` distinct price rows per symbol, numbered from each end.

    Spark applies a limit on ``row_number`` within each task before it shuffles by symbol.
    """
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )

    prices = union_prices(quotes, indices).distinct()
    symbol_window = Window.partitionBy("symbol")
    asc_window = symbol_window.orderBy(
        F.asc("trade_date"), F.asc_nulls_last("adj_close")
    )
    desc_window = symbol_window.orderBy(
        F.desc("trade_date"), F.desc_nulls_first("adj_close")
    )
    head = prices.withColumns(
        {"side": F.lit("head"), "place": F.row_number().over(asc_window)}
    )
    tail = prices.withColumns(
        {"side": F.lit("tail"), "place": F.row_number().over(desc_window)}
    )
    return (
        head.unionByName(tail)
        .filter(F.col("place") <= n_rows)
        .select("symbol", "side", "place", "trade_date", "adj_close")
    )


def price_gap_runs(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Find each ticker's runs of consecutive trading days with no price, and flag the fillable ones."""
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )

    days = trading_days(calendar, study)
    day_index = F.broadcast(build_day_index(spark, days, study))

    # Each collected set is bounded by the calendar length, regardless of duplicate rows.
    priced_days = (
        quotes.filter(
            F.col("ticker").isNotNull()
            & F.col("trade_date").between(study.start, study.end)
        )
        .filter(finite_or_null("adj_close").isNotNull())
        .join(day_index, "trade_date")
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_set("day_no")).alias("priced_nos"))
    )

    # A gap lies between two successive priced days, or between a priced day and a period boundary.
    gap_bounds = F.arrays_zip(
        F.array_prepend("priced_nos", 0).alias("before"),
        F.array_append("priced_nos", len(days) + 1).alias("after"),
    )
    prev_day_no = F.col("before")
    next_day_no = F.col("after")
    n_days = (next_day_no - prev_day_no - 1).cast("bigint")
    gaps = priced_days.select("ticker", F.inline(gap_bounds)).filter(n_days > 0)

    start_dates = day_index.select(
        F.col("day_no").alias("first_no"), F.col("trade_date").alias("first_date")
    )
    end_dates = day_index.select(
        F.col("day_no").alias("last_no"), F.col("trade_date").alias("last_date")
    )
    gap_kind = (
        F.when(prev_day_no == 0, "leading")
        .when(next_day_no > len(days), "trailing")
        .otherwise("inner")
    )
    return (
        gaps.join(start_dates, F.col("first_no") == prev_day_no + 1)
        .join(end_dates, F.col("last_no") == next_day_no - 1)
        .select(
            "ticker",
            "first_date",
            "last_date",
            n_days.alias("n_days"),
            gap_kind.alias("kind"),
            ((n_days <= study.max_gap) & (prev_day_no > 0)).alias("fillable"),
        )
    )


def daily_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, duplicate, missing-price and late quotes per day, with each day's calendar status."""
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )

    delay_days = F.datediff(F.col("loaded_at").cast("date"), "trade_date")
    feed_metrics = (
        quotes.filter(F.col("trade_date").isNotNull())
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("ticker").alias("n_tickers"),
            (F.count("ticker") - F.count_distinct("ticker")).alias("n_repeats"),
            F.count_if(finite_or_null("adj_close").isNull()).alias("n_missing"),
            F.count_if(delay_days > 0).alias("n_late"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    calendar_days = calendar.select(
        F.col("cal_date").alias("trade_date"),
        F.when(F.col("trading") == 1, "trading").otherwise("closed").alias("day_kind"),
    )
    return (
        calendar_days.join(feed_metrics, "trade_date", "full")
        .fillna("unlisted", ["day_kind"])
        .fillna(0, ["n_rows", "n_tickers", "n_repeats", "n_missing", "n_late"])
    )


def monthly_price_stats(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute min, mean, max and sample standard deviation of deduplicated prices per symbol and month."""
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )

    price = F.col("adj_close")
    # Merging partial variances can introduce floating-point error even when all prices are equal.
    is_constant = (F.count(price) > 1) & (F.min(price) == F.max(price))
    return (
        union_prices(quotes, indices, (study.start, study.end))
        .join(
            F.broadcast(calendar), F.col("trade_date") == F.col("cal_date"), "left_semi"
        )
        .distinct()
        .groupBy(
            "symbol", F.year("trade_date").alias("y"), F.month("trade_date").alias("m")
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


def month_end_prices(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each symbol's prices on the last trading day of each month, with no fallback to earlier days."""
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )

    month_ends = trading_days(calendar, study, month_ends_only=True)
    return (
        union_prices(quotes, indices)
        .filter(F.col("trade_date").isin(month_ends))
        .distinct()
    )
