"""Distinguish bad ticks from unadjusted splits, and repair series that the outlier screen would drop.

Detection uses only observed prices, never filled ones. Every run starts from the raw quotes and
leaves them unchanged, so a split adjustment cannot be applied twice.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import finite_or_null, interpolate_at, snap_to_zero
from closebell.operators.cleaning import align_and_fill, load_daily_prices
from closebell.sources import schemas
from closebell.sources.calendars import build_day_index
from closebell.sources.folders import (
    ensure_checkpoint_dir,
    next_version_path,
    new_scratch_path,
)
from closebell.study import Study

# Number of prices used to estimate the price level on each side of a jump.
PRICES_PER_LEVEL = 5
# Relative tolerance within which two prices are considered to be at the same level.
LEVEL_TOLERANCE = 0.25
# Maximum distance of a price ratio from an integer factor, and from an announced factor (in log space).
WHOLE_FACTOR_TOLERANCE = 0.3
ANNOUNCED_FACTOR_TOLERANCE = 0.2


def diagnose_jumps(panel: DataFrame, study: Study) -> DataFrame:
    """Return the panel's observed rows with ``prev_adj_close`` and the ``cause`` of each outlier return."""
    symbol_window = Window.partitionBy("symbol").orderBy("day_no")
    price = F.col("adj_close")
    prev_price = F.col("prev_adj_close")
    window_cols = {
        "prev_adj_close": F.lag(price).over(symbol_window),
        "before": F.collect_list(price).over(
            symbol_window.rowsBetween(-PRICES_PER_LEVEL, -2)
        ),
        "after": F.collect_list(price).over(
            symbol_window.rowsBetween(1, PRICES_PER_LEVEL - 1)
        ),
    }

    def fraction_near_level(prices_col: str, level: Column) -> Column:
        matches = F.filter(
            prices_col, lambda x: F.abs(x - level) <= LEVEL_TOLERANCE * F.abs(level)
        )
        return F.try_divide(F.size(matches), F.size(prices_col))

    factor = 1 + F.col("ret")
    is_stable = (fraction_near_level("before", prev_price) == 1) & (
        fraction_near_level("after", price) == 1
    )
    cause = (
        F.when(fraction_near_level("after", prev_price) > 0, "spike")
        .when(fraction_near_level("before", price) > 0, "rebound")
        .when(
            is_stable & (F.abs(factor - F.round(factor)) <= WHOLE_FACTOR_TOLERANCE),
            "reverse_split",
        )
        .otherwise("unexplained")
    )
    observed = panel.filter(F.col("origin") == "observed").withColumns(window_cols)
    return observed.withColumn("cause", F.when(F.col("ret") > study.max_return, cause))


def audit_splits(
    actions: DataFrame, daily_prices: DataFrame, days: list[date], study: Study
) -> DataFrame:
    """Check the latest announcement of each uncancelled split against the prices around its ex-date."""
    factor = F.col("split_factor")
    splits = (
        actions.dropna(subset=["ticker", "ex_date"])
        .groupBy("ticker", "ex_date")
        .agg(F.max(F.struct("announced_at", "action_id", factor)).alias("notice"))
        .select("ticker", "ex_date", "notice.action_id", "notice.split_factor")
        .filter((finite_or_null("split_factor") > 0) & (factor != 1))
    )
    # Each collected array is bounded: at most one entry per trading day.
    price_histories = (
        daily_prices.filter(F.col("price") > 0)
        .join(
            F.broadcast(build_day_index(daily_prices.sparkSession, days, study)),
            "trade_date",
            "left_semi",
        )
        .groupBy(F.col("symbol").alias("ticker"))
        .agg(
            F.sort_array(F.collect_list(F.struct("trade_date", "price"))).alias(
                "history"
            )
        )
    )
    pre_split_prices = F.filter(
        "history", lambda day: day["trade_date"] < F.col("ex_date")
    )
    post_split_prices = F.filter(
        "history", lambda day: day["trade_date"] >= F.col("ex_date")
    )

    def median_price(prices_col: str) -> Column:
        return interpolate_at(
            F.sort_array(F.col(prices_col)["price"]), (F.size(prices_col) - 1) / 2
        )

    def indicates_split(ratio_col: str) -> Column:
        return F.abs(F.log(F.col(ratio_col) / factor)) < F.abs(F.log(ratio_col))

    price_ratios = (
        splits.join(price_histories, "ticker", "left")
        .withColumn("before", F.slice(F.reverse(pre_split_prices), 1, PRICES_PER_LEVEL))
        .withColumn("after", F.slice(post_split_prices, 1, PRICES_PER_LEVEL))
        .select(
            *splits.columns,
            F.get("after", 0)["trade_date"].alias("first_date"),
            (F.get("after", 0)["price"] / F.get("before", 0)["price"]).alias(
                "price_step"
            ),
            (median_price("after") / median_price("before")).alias("level_step"),
        )
    )
    matches_factor = (
        F.abs(F.log(F.col("price_step") / factor)) < ANNOUNCED_FACTOR_TOLERANCE
    )
    verdict = (
        F.when(F.col("price_step").isNull(), "unchecked")
        .when(
            indicates_split("price_step")
            & indicates_split("level_step")
            & matches_factor,
            "unadjusted",
        )
        .otherwise("not_shown")
    )
    return price_ratios.withColumn("verdict", verdict)


def outlier_diagnosis(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Classify the likely cause of each outlier return so that dropped series can be repaired.

    A ``spike`` reverts to the previous price level, and a ``rebound`` recovers a recent level; both
    indicate bad ticks. A ``reverse_split`` is a jump by a near-integer factor between two stable
    levels. Anything else is ``unexplained``, since treating a bad tick as a split would rescale the
    entire price history.
    """
    daily_prices, days = load_daily_prices(spark, data_dir, study)
    return (
        diagnose_jumps(
            align_and_fill(daily_prices, days, study).filter(~F.col("kept")), study
        )
        .filter(F.col("cause").isNotNull())
        .select("symbol", "trade_date", "prev_adj_close", "adj_close", "ret", "cause")
    )


def split_audit(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Check every announced split against the prices, including price drops the outlier screen ignores.

    ``price_step`` is the ratio of the prices just after and before the split; ``level_step`` uses the
    medians of up to five prices per side. The verdict is ``unadjusted`` if both reflect the announced
    factor, ``not_shown`` if they do not, and ``unchecked`` if either side has no price.
    """
    actions = spark.read.schema(schemas.CORPORATE_ACTIONS).parquet(
        f"{data_dir}/corporate_actions.parquet"
    )
    daily_prices, days = load_daily_prices(spark, data_dir, study)
    return audit_splits(actions, daily_prices, days, study)


def price_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Remove bad ticks, apply missing split adjustments, rerun cleaning and write ``repaired_prices``.

    A price near a jump is ``removed`` if it is above (spike) or below (rebound) the geometric mean of
    the jump's two prices. Other prices are multiplied by ``factor``, the product of all later unadjusted
    split factors. No series is dropped; ``kept`` indicates whether it now passes the outlier screen.
    """
    out_dir = out_dir or new_scratch_path(spark, "repair")
    actions = spark.read.schema(schemas.CORPORATE_ACTIONS).parquet(
        f"{data_dir}/corporate_actions.parquet"
    )
    daily_prices, days = load_daily_prices(spark, data_dir, study)
    ensure_checkpoint_dir(spark)
    daily_prices = daily_prices.filter(F.col("complete")).checkpoint()

    symbol_window = Window.partitionBy("symbol").orderBy("day_no")
    price, cause = F.col("adj_close"), F.col("cause")
    geo_mean = F.sqrt(price * F.col("prev_adj_close"))
    upper_bound = F.min(F.when(cause == "spike", geo_mean)).over(
        symbol_window.rowsBetween(1 - PRICES_PER_LEVEL, 0)
    )
    lower_bound = F.max(F.when(cause == "rebound", geo_mean)).over(
        symbol_window.rowsBetween(1, PRICES_PER_LEVEL)
    )
    bad_ticks = (
        diagnose_jumps(
            align_and_fill(daily_prices, days, study).filter(~F.col("kept")), study
        )
        .withColumn("removed", (price > upper_bound) | (price < lower_bound))
        .groupBy("symbol")
        .agg(
            F.collect_list(F.when(F.col("removed"), F.col("trade_date"))).alias(
                "misprinted_days"
            )
        )
    )
    unadjusted_splits = (
        audit_splits(actions, daily_prices, days, study)
        .filter(F.col("verdict") == "unadjusted")
        .groupBy(F.col("ticker").alias("symbol"))
        .agg(
            F.sort_array(F.collect_list(F.struct("ex_date", "split_factor"))).alias(
                "splits"
            )
        )
    )
    repairs = bad_ticks.join(unadjusted_splits, "symbol", "full").checkpoint()

    later_splits = F.filter(
        "splits", lambda split: split["ex_date"] > F.col("trade_date")
    )
    cumulative_factor = F.aggregate(
        later_splits, F.lit(1.0), lambda acc, split: acc * split["split_factor"]
    )
    factor = F.coalesce(cumulative_factor, F.lit(1.0))
    is_removed = F.coalesce(
        F.array_contains("misprinted_days", F.col("trade_date")), F.lit(False)
    )
    adjusted_prices = daily_prices.join(repairs, "symbol", "left").withColumn(
        "price", F.when(~is_removed, F.col("price") * factor)
    )
    repaired_prices = (
        align_and_fill(adjusted_prices.select(daily_prices.columns), days, study)
        .join(repairs, "symbol", "left")
        .withColumns(
            {"ret": snap_to_zero(F.col("ret")), "factor": factor, "removed": is_removed}
        )
        .select("symbol", "trade_date", "adj_close", "ret", "factor", "removed", "kept")
    )

    path = next_version_path(spark, f"{out_dir}/repaired_prices")
    repaired_prices.write.parquet(path)
    return spark.read.schema(repaired_prices.schema).parquet(path)
