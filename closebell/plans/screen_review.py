"""Reports on screening inputs and exclusions, for tuning the warehouse's thresholds.

The jobs apply the rules in ``closebell.operators.screening`` to the raw tables without modifying the
warehouse, so a threshold can be evaluated before the warehouse is rebuilt with it.
"""

import math
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import finite_or_null, snap_to_zero
from closebell.functions.partitioning import (
    ROWS_PER_TASK,
    repartition_by_symbol,
    number_rows,
    deduplicate_skewed_symbols,
)
from closebell.operators.cleaning import (
    clean_returns,
    union_prices,
    collect_return_vectors,
)
from closebell.operators.screening import (
    build_counted_rows,
    find_exclusions,
    find_incomplete,
    compute_max_returns,
    incomplete_reason,
    outlier_reason,
    pair_prices,
)
from closebell.plans.warehouse import (
    MAX_BUCKETS,
    PRICES_SCHEMA,
    Warehouse,
    calendar_returns,
)
from closebell.sources import schemas
from closebell.sources.calendars import (
    build_market_calendars,
    add_trading_day_columns,
    build_day_index,
    trading_days,
)
from closebell.sources.folders import new_scratch_path, materialize_to_scratch
from closebell.sources.store import Store
from closebell.study import Study


def summarize_daily_returns(
    prices: DataFrame, calendar: DataFrame, *market_cols: str
) -> DataFrame:
    """Compute the count, sum, min and max of the ``pair_prices`` returns per symbol and day.

    Two days with many conflicting prices would produce many pairs, so the statistics are derived from
    daily aggregates instead. No pairs are materialized, and the window has one row per symbol and day.
    If a market column is given, ``calendar`` holds one calendar per market and results are per market.
    """
    days = add_trading_day_columns(calendar, *market_cols).select(
        *market_cols,
        F.col("cal_date").alias("trade_date"),
        "trading",
        "prev_trading_day",
    )
    sort_cols = ["trade_date"]
    if market_cols:
        # Calendars mostly overlap, so compute each date pair once for all markets that share it.
        # Each trading day gets an extra base row, which sorts just before the days that reference it.
        sort_cols = ["prev_trading_day", "trade_date"]
        date_pairs = days.groupBy(sort_cols).agg(
            F.collect_list(F.struct(*market_cols)).alias("markets")
        )
        base_days = (
            days.filter(F.col("trading") == 1)
            .select("trade_date", "trading")
            .distinct()
        )
        base_days = base_days.withColumn("prev_trading_day", F.col("trade_date"))
        days = date_pairs.unionByName(base_days, allowMissingColumns=True)

    price = F.col("adj_close")
    positive = F.when(price > 0, price)
    negative = F.when(price < 0, price)
    inverse = F.try_divide(F.lit(1.0), price)
    daily = (
        prices.groupBy("symbol", "trade_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(price).alias("n_prices"),
            F.sum(price).alias("sum_prices"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
            F.count(inverse).alias("n_inverses"),
            F.sum(inverse).alias("sum_inverses"),
            F.array(
                F.min(negative), F.max(negative), F.min(positive), F.max(positive)
            ).alias("divisors"),
        )
        .join(F.broadcast(days), "trade_date")
    )

    # The base is the symbol's latest prior trading day, and must match the calendar's previous trading day.
    symbol_window = Window.partitionBy("symbol").orderBy(*sort_cols)
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    base_struct = F.struct(
        "trade_date", "n_rows", "n_inverses", "sum_inverses", "divisors"
    )
    base = F.last(F.when(F.col("trading") == 1, base_struct), ignorenulls=True).over(
        preceding_window
    )
    paired = daily.withColumn("base", base).filter(
        F.col("base.trade_date") == F.col("prev_trading_day")
    )

    # A ratio is monotonic on either side of zero, so its min and max occur at these boundary values.
    ratios = [
        F.col(bound) / F.col("base.divisors")[i]
        for bound in ("low", "high")
        for i in range(4)
    ]
    n_returns = F.col("n_prices") * F.col("base.n_inverses")
    stats = paired.select(
        *(["markets"] if market_cols else []),
        "symbol",
        "trade_date",
        (F.col("n_rows") * F.col("base.n_rows")).alias("n_pairs"),
        n_returns.alias("n_returns"),
        (F.col("sum_prices") * F.col("base.sum_inverses") - n_returns).alias("sum_ret"),
        (F.least(*ratios) - 1).alias("min_ret"),
        (F.greatest(*ratios) - 1).alias("max_ret"),
    )
    return (
        stats.select(F.inline("markets"), *stats.columns[1:]) if market_cols else stats
    )


def return_summary(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute the market-wide min, mean and max return before and after the outlier screen."""
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )

    prices = union_prices(quotes, indices, (study.start, study.end)).distinct()
    symbol_stats = (
        summarize_daily_returns(prices, calendar)
        .groupBy("symbol")
        .agg(
            F.sum("n_pairs").alias("n_rows"),
            F.sum("n_returns").alias("n_returns"),
            F.sum("sum_ret").alias("sum_ret"),
            F.min("min_ret").alias("min_ret"),
            F.max("max_ret").alias("max_ret"),
        )
        .join(find_incomplete(quotes, "ticker", calendar, study), "symbol", "left_anti")
    )

    passes_screen = F.coalesce(F.col("max_ret") <= study.max_return, F.lit(True))
    stages = []
    for stage, is_included in (
        ("before_screen", F.lit(True)),
        ("after_screen", passes_screen),
    ):
        stats = F.when(
            is_included,
            F.struct("n_rows", "n_returns", "sum_ret", "min_ret", "max_ret"),
        )
        stages.append(
            F.struct(
                F.lit(stage).alias("stage"),
                F.zeroifnull(F.sum(stats["n_rows"])).alias("n_rows"),
                F.zeroifnull(F.sum(stats["n_returns"])).alias("n_returns"),
                F.count_if(is_included).alias("n_symbols"),
                F.min(stats["min_ret"]).alias("min_ret"),
                F.try_divide(F.sum(stats["sum_ret"]), F.sum(stats["n_returns"])).alias(
                    "avg_ret"
                ),
                F.max(stats["max_ret"]).alias("max_ret"),
            )
        )
    return symbol_stats.agg(F.array(stages).alias("stages")).select(F.inline("stages"))


def ranked_returns(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Rank all returns before the outlier screen in descending order, including both prices for review.

    Null returns sort first, since they also indicate bad data. Prices are paired within the buckets
    of a scratch snapshot, and derived columns are dropped before the sort and recomputed afterwards.
    """
    warehouse = Warehouse(spark, data_dir, None, study)
    rows = warehouse.delivered_rows()
    warehouse.list_symbols(find_incomplete(rows, "symbol", warehouse.calendar, study))
    warehouse.write_prices(rows)

    ret = F.try_divide("adj_close", "prev_adj_close") - 1
    sort_cols = [
        ret.desc_nulls_first(),
        F.asc("symbol"),
        F.asc("trade_date"),
        F.asc_nulls_last("adj_close"),
        F.asc_nulls_last("prev_adj_close"),
    ]
    with warehouse.bucketed("prices", PRICES_SCHEMA) as prices:
        pairs = pair_prices(prices, warehouse.calendar).withColumn(
            "gap", F.datediff("trade_date", "prev_date")
        )
        ranked = number_rows(pairs.drop("prev_date", "ret"), sort_cols, prices.count())
    return ranked.select(
        F.col("position").alias("place"),
        "symbol",
        "trade_date",
        "adj_close",
        F.date_sub("trade_date", "gap").alias("prev_date"),
        "prev_adj_close",
        ret.alias("ret"),
    )


def approx_return_quantiles(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    percents: tuple[int, ...] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate quantiles of the screened returns per year, with at most 0.05% rank error."""
    probabilities = [percent / 100 for percent in percents]
    return (
        calendar_returns(spark, data_dir, study=study)
        .groupBy(F.year("trade_date").alias("y"))
        .agg(
            F.count("ret").alias("n_returns"),
            F.percentile_approx("ret", probabilities, accuracy=2000).alias(
                "quantile_ret"
            ),
        )
        .filter(F.col("n_returns") > 0)
        .withColumn("pct", F.lit(list(percents)))
        .select("y", "n_returns", F.inline(F.arrays_zip("pct", "quantile_ret")))
        .select("y", "pct", "n_returns", "quantile_ret")
    )


def screen_sensitivity(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    complete_pcts: tuple[int, ...] = (90, 95, 99, 100),
    return_pcts: tuple[int, ...] = (50, 100, 200, 500),
) -> DataFrame:
    """Count the symbols each screen would exclude for every combination of the two thresholds.

    Prices are aggregated once, to a row count and a maximum return per symbol.
    """
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )

    in_period = F.col("trade_date").between(study.start, study.end)
    quote_counts = (
        quotes.filter(in_period)
        .select("ticker", F.col("ticker").alias("symbol"))
        .unionByName(
            indices.filter(in_period).select("symbol"), allowMissingColumns=True
        )
        .filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count("ticker").alias("n_quotes"))
    )
    # Round off floating-point error so that a gain such as 0.2 to 0.3 exactly equals a 50% threshold.
    prices = union_prices(quotes, indices, (study.start, study.end))
    max_returns = compute_max_returns(prices, calendar).withColumn(
        "max_ret", F.round("max_ret", 9)
    )

    n_days = len(trading_days(calendar, study))
    outcomes = []
    for complete_pct in complete_pcts:
        required_rows = replace(study, min_complete=complete_pct / 100).required_rows(
            n_days
        )
        is_incomplete = F.col("n_quotes").between(1, required_rows - 1)
        for return_pct in return_pcts:
            is_outlier = ~is_incomplete & (F.col("max_ret") > return_pct / 100)
            outcomes.append(
                F.struct(
                    F.lit(complete_pct).alias("min_complete_pct"),
                    F.lit(return_pct).alias("max_return_pct"),
                    F.count_if(is_incomplete).alias("n_incomplete"),
                    F.count_if(is_outlier).alias("n_outliers"),
                )
            )
    return (
        quote_counts.join(max_returns, "symbol", "left")
        .agg(F.array(outcomes).alias("outcomes"), F.count("*").alias("n_symbols"))
        .select(F.inline("outcomes"), "n_symbols")
        .withColumn(
            "n_kept", F.col("n_symbols") - F.col("n_incomplete") - F.col("n_outliers")
        )
        .drop("n_symbols")
    )


def market_calendar_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Build and import every market's calendar, and screen all prices against each one.

    Writes ``market_calendars``, ``market_standings`` and ``market_exclusions``. Returns, per market
    and symbol, either the exclusion reason or the return count and maximum return.
    """
    store = Store(spark, out_dir or new_scratch_path(spark, "market-screen"))
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )

    calendars = store.write(
        "market_calendars", build_market_calendars(spark, data_dir, store.folder, study)
    )
    schemas.require_unique_key(
        calendars, ["market", "cal_date"], "the market calendars"
    )
    calendars = calendars.filter(F.col("cal_date").between(study.start, study.end))

    # Every market has a row for every day, so joining on a symbol's first date gives one row per market.
    counted_rows = build_counted_rows(quotes, indices, study)
    n_days = F.count_if(F.col("trading") == 1).over(Window.partitionBy("market"))
    quote_counts = (
        counted_rows.groupBy("symbol")
        .agg(F.sum("n_copies").alias("n_quotes"), F.min("trade_date").alias("cal_date"))
        .join(
            calendars.select("market", "cal_date", n_days.alias("trading_days")),
            "cal_date",
        )
    )
    # Each day enters the sort at least twice (base row and date pair), so halve the rows per task.
    prices = repartition_by_symbol(
        counted_rows.drop("n_copies"), ROWS_PER_TASK // 2
    ).distinct()
    return_stats = (
        summarize_daily_returns(prices, calendars, "market")
        .groupBy("market", "symbol")
        .agg(F.sum("n_pairs").alias("n_pairs"), F.max("max_ret").alias("max_ret"))
    )

    required_rows = F.lit(Decimal(str(study.min_complete))) * F.col("trading_days")
    is_incomplete = (F.col("n_quotes") > 0) & (F.col("n_quotes") < required_rows)
    reason = F.when(is_incomplete, incomplete_reason(study)).when(
        F.col("max_ret") > study.max_return, outlier_reason(study)
    )
    screen_results = quote_counts.join(
        return_stats, ["market", "symbol"], "left"
    ).select(
        "market",
        "symbol",
        "trading_days",
        reason.alias("reason"),
        F.zeroifnull(F.when(reason.isNull(), F.col("n_pairs"))).alias("return_rows"),
        F.when(reason.isNull(), F.col("max_ret")).alias("max_ret"),
    )
    stored = store.write("market_standings", screen_results)
    store.write(
        "market_exclusions",
        stored.dropna(subset="reason").select("market", "symbol", "reason"),
    )
    store.publish()
    return stored


def compute_point_in_time_returns(
    rows: DataFrame, calendar: DataFrame, study: Study
) -> DataFrame:
    """Compute annual returns and eventual exclusion reasons for each year's point-in-time universe."""
    test_year = F.col("test_year")
    known_from = F.col("known_from")
    period_rows = rows.filter(F.col("trade_date").between(study.start, study.end))
    as_of_rows = period_rows.filter(known_from <= study.end.year).withColumn(
        "test_year", F.explode(F.sequence(known_from, F.lit(study.end.year)))
    )

    # The outlier screen treats each (test_year, symbol) as a separate series.
    outliers = compute_max_returns(as_of_rows, calendar, "test_year").filter(
        F.col("max_ret") > study.max_return
    )
    days = trading_days(calendar, study)
    years = range(study.start.year, study.end.year + 1)
    required_rows = F.lit(
        [study.required_rows(sum(day.year < year for day in days)) for year in years]
    )
    universe = (
        as_of_rows.groupBy(test_year, "symbol")
        .agg(F.sum("n_copies").alias("n_quotes"))
        .filter(
            ~F.col("n_quotes").between(
                1, required_rows[test_year - study.start.year] - 1
            )
        )
        .join(outliers, ["test_year", "symbol"], "left_anti")
    )

    year_end_prices = (
        rows.filter(F.col("adj_close") > 0)
        .groupBy("symbol", "trade_date")
        .agg(
            (F.sum_distinct("adj_close") / F.count_distinct("adj_close")).alias("price")
        )
        .groupBy("symbol", F.year("trade_date").alias("year"))
        .agg(F.max_by("price", "trade_date").alias("price"))
    )
    year = F.col("year")
    closing, opening = (
        F.max_by("price", F.when(cond, year))
        for cond in (year == test_year, year < test_year)
    )
    exclusions = find_exclusions(period_rows, calendar, study).withColumnRenamed(
        "reason", "later_reason"
    )
    return (
        universe.join(year_end_prices, "symbol", "left")
        .groupBy(test_year, "symbol")
        .agg(snap_to_zero(closing / opening - 1).alias("year_return"))
        .join(exclusions, "symbol", "left")
        .select(test_year, "symbol", "later_reason", "year_return")
    )


def survivorship_bias(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compare the symbols passing both screens at each year's start with those passing over the full period.

    Each year's screens use only rows dated and loaded before that year, which excludes quotes without a
    load timestamp. ``later_reason`` is the exclusion reason over the full period. ``universe_return`` is
    the year's mean return across the point-in-time universe, and ``survivor_return`` is the mean across
    the survivors; their difference is the survivorship bias.
    """
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )

    is_available = F.col("is_quote").isNull() | F.col("loaded_at").isNotNull()
    available_year = F.when(
        is_available, F.greatest(F.year("trade_date"), F.year("loaded_at"))
    )
    rows = (
        quotes.withColumnRenamed("ticker", "symbol")
        .withColumn("is_quote", F.lit(True))
        .unionByName(indices, allowMissingColumns=True)
        .dropna(subset=["symbol", "trade_date"])
        .select(
            "symbol",
            "trade_date",
            finite_or_null("adj_close").alias("adj_close"),
            (available_year + 1).alias("known_from"),
            F.col("is_quote").isNotNull().cast("long").alias("n_copies"),
        )
    )

    # Rows are scanned several times and replicated for each later year, so bucket them to avoid shuffles.
    deduplicated, n_rows = deduplicate_skewed_symbols(rows)
    n_exploded_rows = n_rows * (study.end.year - study.start.year + 1) / 2
    n_buckets = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_exploded_rows / ROWS_PER_TASK),
    )
    store = Store(spark, new_scratch_path(spark, "known-prices"))
    store.notes["n_buckets"] = min(n_buckets, MAX_BUCKETS)
    store.write_buckets(
        "prices", deduplicated.repartition(store.notes["n_buckets"], "symbol")
    )
    with store.bucketed(
        "prices", f"{PRICES_SCHEMA}, known_from int, n_copies bigint"
    ) as bucketed_prices:
        returns = compute_point_in_time_returns(
            bucketed_prices, calendar, study
        ).checkpoint()
    survivor_return = F.when(F.col("later_reason").isNull(), F.col("year_return"))
    mean_returns = returns.groupBy("test_year").agg(
        snap_to_zero(F.avg("year_return")).alias("universe_return"),
        snap_to_zero(F.avg(survivor_return)).alias("survivor_return"),
    )
    return returns.join(F.broadcast(mean_returns), "test_year")


def return_exclusion_review(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    reason_prefix: str = "Return",
) -> DataFrame:
    """Return the manual and screened exclusions matching ``reason_prefix``, with their price ranges."""
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )
    prior = spark.read.schema(schemas.PRIOR_EXCLUSIONS).parquet(
        f"{data_dir}/prior_exclusions.parquet"
    )

    manual_exclusions = prior.withColumnRenamed("ticker", "symbol")
    screen_exclusions = find_exclusions(
        build_counted_rows(quotes, indices, study), calendar, study
    )
    screen_exclusions = screen_exclusions.join(manual_exclusions, "symbol", "left_anti")
    price_ranges = (
        quotes.filter(F.col("trade_date").between(study.start, study.end))
        .groupBy(F.col("ticker").alias("symbol"))
        .agg(
            F.count("*").alias("n_quotes"),
            F.min(finite_or_null("adj_close")).alias("min_price"),
            F.max(finite_or_null("adj_close")).alias("max_price"),
        )
    )
    return (
        manual_exclusions.unionByName(screen_exclusions)
        .filter(F.col("reason").startswith(reason_prefix))
        .join(price_ranges, "symbol", "left")
        .fillna(0, ["n_quotes"])
    )


def return_path_reconciliation(
    spark: SparkSession, data_dir: str, study: Study = Study(), tolerance: float = 1e-9
) -> DataFrame:
    """Count, per symbol, the days on which the warehouse and analysis pipelines' returns differ.

    They differ around gaps, which only the analysis pipeline fills, and on days with conflicting
    prices, which only the analysis pipeline averages.
    """
    quotes = spark.read.schema(schemas.QUOTES).parquet(f"{data_dir}/eod_quotes.parquet")
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )

    prices = union_prices(quotes, indices, (study.start, study.end))
    daily_stats = summarize_daily_returns(repartition_by_symbol(prices), calendar)

    # Collect the filled returns into one array per symbol, so the join needs no shuffle by day.
    return_vectors = collect_return_vectors(clean_returns(spark, data_dir, study))
    day_index = build_day_index(
        spark, trading_days(calendar, study, study.monthly), study
    )
    filled_counts = return_vectors.select(
        "symbol",
        F.size(F.array_compact("rets")).cast("long").alias("filled_days"),
        F.lit(True).alias("in_filled"),
    )

    # All of a day's warehouse returns are within tolerance of the filled return if their min and max are.
    ret = F.get("rets", F.col("day_no") - 1)
    min_ret = F.col("min_ret")
    max_ret = F.col("max_ret")
    max_abs_diff = F.greatest(F.abs(max_ret - ret), F.abs(min_ret - ret))
    calendar_count_cols = [
        "paired_days",
        "calendar_days",
        "agreeing_days",
        "differing_days",
    ]
    symbol_stats = (
        daily_stats.join(F.broadcast(day_index), "trade_date", "left")
        .join(return_vectors.hint("merge"), "symbol", "left")
        .groupBy("symbol")
        .agg(
            F.count("n_pairs").alias("paired_days"),
            F.count(max_ret).alias("calendar_days"),
            F.count_if(max_abs_diff <= tolerance).alias("agreeing_days"),
            F.count_if(max_abs_diff > tolerance).alias("differing_days"),
            F.max(max_ret).alias("max_ret"),
        )
        .join(filled_counts, "symbol", "full")
        .fillna(
            {
                "in_filled": False,
                "filled_days": 0,
                **dict.fromkeys(calendar_count_cols, 0),
            }
        )
    )

    # Apply the warehouse's screens to these aggregates to avoid a separate pass over the data.
    is_excluded = F.col("reason").isNotNull() | (max_ret > study.max_return)
    shared_days = F.col("agreeing_days") + F.col("differing_days")
    return (
        symbol_stats.join(
            find_incomplete(quotes, "ticker", calendar, study), "symbol", "left"
        )
        .withColumns(
            {
                name: F.when(is_excluded, 0).otherwise(F.col(name))
                for name in calendar_count_cols
            }
        )
        .select(
            "symbol",
            (F.col("paired_days") > 0).alias("in_calendar"),
            "in_filled",
            "agreeing_days",
            "differing_days",
            (F.col("calendar_days") - shared_days).alias("calendar_only_days"),
            (F.col("filled_days") - shared_days).alias("filled_only_days"),
        )
        .filter(F.col("in_calendar") | F.col("in_filled"))
    )
