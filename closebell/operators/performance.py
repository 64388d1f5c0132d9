"""Absolute and benchmark-relative performance and risk metrics for each cleaned series.

Every job here groups or windows by symbol. A cleaned series has one row per day, so group size is
bounded by the trading calendar and the benchmark is safe to broadcast. The cleaned output is already
partitioned by symbol, so a job that consumes it directly needs no additional shuffle.

Statistics and cumulative products both skip null returns.
"""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.measures import (
    ZERO_TOLERANCE,
    annual_measures,
    compound_rate,
    interpolate_at,
    snap_to_zero,
)
from closebell.operators.cleaning import clean_returns
from closebell.study import Study


def t_central_probability(
    angle: np.ndarray | float, freedom: int
) -> np.ndarray | float:
    """Return P(|T| < t) under Student's t distribution, where angle = atan(t / sqrt(freedom)).

    Spark has no t distribution, so this uses the finite series for integer degrees of freedom
    (Abramowitz and Stegun, 26.7.3 and 26.7.4). The jobs apply it to one aggregated row per symbol.
    """
    sine, cosine = np.sin(angle), np.cos(angle)
    series_sum, cos_squared = 1.0, cosine * cosine
    for k in range(freedom - 2, 1, -2):
        series_sum = 1 + series_sum * cos_squared * ((k - 1) / k)
    if freedom % 2 == 0:
        return sine * series_sum
    return (angle + (sine * cosine * series_sum if freedom > 1 else 0)) * 2 / math.pi


def t_quantile(confidence: float, freedom: int) -> float:
    """Solve P(|T| < t) = confidence for t by bisection on the angle."""
    low, high = 0.0, math.pi / 2
    for _ in range(60):
        mid = (low + high) / 2
        if t_central_probability(mid, freedom) < confidence:
            low = mid
        else:
            high = mid
    return math.tan(high) * math.sqrt(freedom)


def t_critical(confidence: pd.Series, freedom: pd.Series) -> pd.Series:
    """Return two-sided critical t values, or null where the degrees of freedom are below 1."""
    pairs = list(zip(confidence, freedom))
    critical_values = {pair: t_quantile(*pair) for pair in set(pairs) if pair[1] >= 1}
    return pd.Series([critical_values.get(pair) for pair in pairs], dtype="float64")


def correlation_p_value(correlation: pd.Series, n_obs: pd.Series) -> pd.Series:
    """Return the two-sided p-value for the null hypothesis of zero correlation.

    The t statistic r * sqrt((n - 2) / (1 - r^2)) corresponds to the angle asin(r), which stays
    finite for a perfect correlation.
    """
    angles = np.arcsin(correlation.abs().clip(upper=1.0))
    central_probs = pd.Series(np.nan, index=angles.index)
    for n in n_obs[n_obs > 2].unique():
        central_probs[n_obs == n] = t_central_probability(
            angles[n_obs == n].to_numpy(), n - 2
        )
    return (1 - central_probs).clip(lower=0.0)


def return_stats(
    spark: SparkSession, data_dir: str, study: Study = Study(), confidence: float = 0.95
) -> DataFrame:
    """Compute counts, quartiles, means, confidence limits of the mean, and moments for each series."""
    ret = F.col("ret")
    moments = (
        clean_returns(spark, data_dir, study)
        .groupBy("symbol")
        .agg(
            F.count(ret).alias("n_obs"),
            F.count_if(ret.isNull()).alias("n_missing"),
            F.sort_array(F.collect_list(ret)).alias("ordered"),
            F.avg(ret).alias("mean_ret"),
            compound_rate(ret, 1).alias("geo_mean"),
            F.var_samp(ret).alias("var_ret"),
            F.skewness(ret).alias("skewness"),
            F.kurtosis(ret).alias("excess_kurtosis"),
        )
    )

    n_obs = F.col("n_obs")
    critical_value = F.pandas_udf(t_critical, "double")(F.lit(confidence), n_obs - 1)
    quantiles = {
        "min_ret": 0.0,
        "q1": 0.25,
        "median_ret": 0.5,
        "q3": 0.75,
        "max_ret": 1.0,
    }
    stats = (
        moments.withColumns(
            {
                name: interpolate_at(F.col("ordered"), q * (n_obs - 1))
                for name, q in quantiles.items()
            }
        )
        .withColumn("stdev", F.sqrt("var_ret"))
        .withColumn("se_mean", F.try_divide("stdev", F.sqrt(n_obs)))
        .withColumn("margin", F.col("se_mean") * critical_value)
        .withColumn("lcl_mean", F.col("mean_ret") - F.col("margin"))
        .withColumn("ucl_mean", F.col("mean_ret") + F.col("margin"))
    )
    metric_cols = [
        "min_ret",
        "q1",
        "median_ret",
        "mean_ret",
        "geo_mean",
        "q3",
        "max_ret",
        "se_mean",
        "lcl_mean",
        "ucl_mean",
        "var_ret",
        "stdev",
        "skewness",
        "excess_kurtosis",
    ]
    return stats.select(
        "symbol",
        "n_obs",
        "n_missing",
        *[snap_to_zero(F.col(name)).alias(name) for name in metric_cols],
    )


def distribution_stats(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute each series' standard deviation and its population and sample skewness and kurtosis."""
    moments = (
        clean_returns(spark, data_dir, study)
        .groupBy("symbol")
        .agg(
            F.count("ret").alias("n_obs"),
            F.stddev_samp("ret").alias("stdev"),
            F.skewness("ret").alias("skewness"),
            F.kurtosis("ret").alias("excess_kurtosis"),
        )
    )
    n = F.col("n_obs")
    skewness = F.col("skewness")
    excess_kurtosis = F.col("excess_kurtosis")
    sample_excess_kurtosis = (
        ((n + 1) * excess_kurtosis + 6) * (n - 1) / ((n - 2) * (n - 3))
    )
    return moments.select(
        "symbol",
        "n_obs",
        "stdev",
        "skewness",
        (excess_kurtosis + 3).alias("kurtosis"),
        "excess_kurtosis",
        F.when(n >= 3, skewness * F.sqrt(n * (n - 1)) / (n - 2)).alias(
            "sample_skewness"
        ),
        F.when(n >= 4, sample_excess_kurtosis).alias("sample_excess_kurtosis"),
    )


def annualized_returns(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute the annualized geometric return, volatility and Sharpe ratio of each series."""
    return (
        clean_returns(spark, data_dir, study)
        .groupBy("symbol")
        .agg(F.count("ret").alias("n_obs"), *annual_measures(F.col("ret"), study))
        .withColumns(
            {name: snap_to_zero(F.col(name)) for name in ("ann_return", "sharpe")}
        )
    )


def monthly_annualized_returns(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute the ``annualized_returns`` metrics from month-end returns, with 12 periods per year."""
    return annualized_returns(
        spark, data_dir, replace(study, monthly=True, stored_returns=None)
    )


def cumulative_return(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute the total compounded return of each series over the study period."""
    return (
        clean_returns(spark, data_dir, study)
        .groupBy("symbol")
        .agg(
            F.count("ret").alias("n_obs"),
            snap_to_zero(F.product(1 + F.col("ret")) - 1).alias("cum_return"),
        )
    )


def box_stats(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Compute Tukey box plot statistics for each series: hinges, whiskers and outlier counts."""
    returns_by_symbol = (
        clean_returns(spark, data_dir, study)
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list("ret")).alias("ordered"))
    )
    sorted_returns = F.col("ordered")
    n = F.size("ordered")
    hinge_depth = F.floor((n + 3) / 2) / 2
    hinges = returns_by_symbol.select(
        "symbol",
        "ordered",
        interpolate_at(sorted_returns, hinge_depth - 1).alias("lower_hinge"),
        interpolate_at(sorted_returns, (n - 1) / 2).alias("median_ret"),
        interpolate_at(sorted_returns, n - hinge_depth).alias("upper_hinge"),
    )

    ret = F.col("ret")
    margin = 1.5 * (F.col("upper_hinge") - F.col("lower_hinge"))
    below_fence = ret < F.col("lower_hinge") - margin
    above_fence = ret > F.col("upper_hinge") + margin
    return (
        hinges.withColumn("ret", F.explode_outer(sorted_returns))
        .groupBy("symbol")
        .agg(
            F.count(ret).alias("n_obs"),
            F.min(F.when(~below_fence, ret)).alias("lower_whisker"),
            F.first("lower_hinge").alias("lower_hinge"),
            F.first("median_ret").alias("median_ret"),
            F.first("upper_hinge").alias("upper_hinge"),
            F.max(F.when(~above_fence, ret)).alias("upper_whisker"),
            F.avg(ret).alias("mean_ret"),
            F.count_if(below_fence).alias("n_low_outliers"),
            F.count_if(above_fence).alias("n_high_outliers"),
        )
    )


def downside_risk(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute historical 95% value at risk and expected shortfall, downside deviation and Sortino ratio.

    All metrics are per period, and losses are reported as negative values.
    """
    ret = F.col("ret")
    squared_loss = F.when(ret < 0, ret * ret).when(ret >= 0, 0.0)
    stats = (
        clean_returns(spark, data_dir, study)
        .groupBy("symbol")
        .agg(
            F.count(ret).alias("n_obs"),
            F.sort_array(F.collect_list(ret)).alias("ordered"),
            F.avg(ret).alias("mean_ret"),
            F.sqrt(F.avg(squared_loss)).alias("downside_dev"),
        )
    )
    n_tail = F.ceil(F.col("n_obs") / 20).cast("int")
    tail_sum = F.aggregate(
        F.slice("ordered", 1, n_tail), F.lit(0.0), lambda acc, x: acc + x
    )
    return stats.select(
        "symbol",
        "n_obs",
        interpolate_at(F.col("ordered"), (F.col("n_obs") - 1) / 20).alias("var_95"),
        F.try_divide(tail_sum, n_tail).alias("shortfall_95"),
        "downside_dev",
        F.try_divide("mean_ret", "downside_dev").alias("sortino"),
    )


def cumulative_curve(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute the cumulative compounded return of each series on each trading day."""
    running_window = (
        Window.partitionBy("symbol")
        .orderBy("day_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    wealth = F.product(1 + F.coalesce("ret", F.lit(0.0))).over(running_window)
    return (
        clean_returns(spark, data_dir, study)
        .withColumn("wealth", wealth)
        .select(
            "symbol",
            "trade_date",
            snap_to_zero(F.col("wealth") - 1).alias("cum_return"),
        )
    )


def drawdown_curve(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute daily wealth and drawdown from the running peak. The initial value 1 counts as a peak."""
    running_window = (
        Window.partitionBy("symbol")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        clean_returns(spark, data_dir, study)
        .withColumn(
            "wealth", F.product(1 + F.coalesce("ret", F.lit(0.0))).over(running_window)
        )
        .withColumn(
            "peak", F.greatest(F.max("wealth").over(running_window), F.lit(1.0))
        )
        .withColumn("drawdown", snap_to_zero(F.col("wealth") / F.col("peak") - 1))
        .select("symbol", "trade_date", "wealth", "peak", "drawdown")
    )


def drawdown_episodes(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return one row per drawdown episode, with its depth, trough date and recovery date.

    ``recovery_date`` is the first day the series regains its peak, or null if it never recovers.
    """
    drawdown = F.col("drawdown")
    in_drawdown = drawdown < 0

    # Scan in reverse date order to backfill the recovery date, which identifies each episode.
    reverse_window = (
        Window.partitionBy("symbol")
        .orderBy(F.col("trade_date").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    episode_window = Window.partitionBy("symbol", "recovery_date")
    episode_days = (
        drawdown_curve(spark, data_dir, study)
        .withColumn(
            "recovery_date",
            F.min(F.when(~in_drawdown, F.col("trade_date"))).over(reverse_window),
        )
        .where(in_drawdown)
        .withColumn("depth", F.min(drawdown).over(episode_window))
    )
    at_trough = drawdown - F.col("depth") <= ZERO_TOLERANCE
    return (
        episode_days.groupBy("symbol", "recovery_date")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.min(F.when(at_trough, F.col("trade_date"))).alias("trough_date"),
            F.count("*").alias("n_days"),
            F.min(drawdown).alias("depth"),
        )
        .select(
            "symbol", "start_date", "trough_date", "recovery_date", "n_days", "depth"
        )
    )


def join_benchmark_returns(returns: DataFrame, study: Study) -> DataFrame:
    """Left join the benchmark's same-day return onto all other series as ``bench_ret``.

    ``paired_ret`` and ``paired_bench`` hold the two returns on days when both are non-null, and are
    null otherwise. Benchmark-relative metrics use these columns, so both sides cover the same days
    and a series keeps its rows even if it never overlaps with the benchmark.

    Every cleaning step operates per symbol, so Spark pushes the benchmark filter down to the file scan.
    The benchmark is cleaned separately from only its row groups, and the full dataset is scanned once.
    """
    is_benchmark = F.col("symbol") == study.benchmark
    benchmark = returns.where(is_benchmark).select(
        "day_no", F.col("ret").alias("bench_ret")
    )
    ret, bench_ret = F.col("ret"), F.col("bench_ret")
    return (
        returns.where(~is_benchmark)
        .join(F.broadcast(benchmark), "day_no", "left")
        .withColumn("paired_ret", F.when(bench_ret.isNotNull(), ret))
        .withColumn("paired_bench", F.when(ret.isNotNull(), bench_ret))
    )


def returns_with_benchmark(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Pair each asset's return with the benchmark return and compute the excess return."""
    returns = join_benchmark_returns(clean_returns(spark, data_dir, study), study)
    excess_ret = F.col("ret") - F.col("bench_ret")
    return returns.select(
        "symbol", "trade_date", "ret", "bench_ret", excess_ret.alias("excess_ret")
    )


def relative_performance(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute the ratio of asset to benchmark cumulative growth over days when both have a return."""
    returns = join_benchmark_returns(clean_returns(spark, data_dir, study), study)
    running_window = (
        Window.partitionBy("symbol")
        .orderBy("day_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    wealth = F.product(1 + F.col("ret")).over(running_window)
    bench_wealth = F.product(1 + F.col("bench_ret")).over(running_window)
    return returns.where(F.col("paired_ret").isNotNull()).select(
        "symbol",
        "trade_date",
        F.try_divide(wealth, bench_wealth).alias("relative_wealth"),
    )


def capm_table(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Compute CAPM metrics per asset: alpha, betas, fit, tracking error, information and Treynor ratios.

    The bull and bear betas use the days when the benchmark return was above and below the
    risk-free rate, respectively.
    """
    returns = join_benchmark_returns(clean_returns(spark, data_dir, study), study)
    periods = study.periods_per_year
    ret = F.col("paired_ret")
    bench_ret = F.col("paired_bench")
    asset_excess = ret - study.risk_free_rate
    bench_excess = bench_ret - study.risk_free_rate
    fits = returns.groupBy("symbol").agg(
        F.count(ret).alias("n_obs"),
        F.regr_intercept(asset_excess, bench_excess).alias("alpha"),
        F.regr_slope(asset_excess, bench_excess).alias("beta"),
        F.regr_slope(asset_excess, F.when(bench_excess > 0, bench_excess)).alias(
            "beta_bull"
        ),
        F.regr_slope(asset_excess, F.when(bench_excess < 0, bench_excess)).alias(
            "beta_bear"
        ),
        # F.corr raises an error on a constant series when ANSI mode is on.
        F.try_divide(
            F.covar_samp(ret, bench_ret), F.stddev_samp(ret) * F.stddev_samp(bench_ret)
        ).alias("correlation"),
        (F.stddev_samp(ret - bench_ret) * math.sqrt(periods)).alias("tracking_error"),
        (compound_rate(ret, periods) - compound_rate(bench_ret, periods)).alias(
            "active_premium"
        ),
        compound_rate(asset_excess, periods).alias("ann_excess"),
    )
    p_value = F.pandas_udf(correlation_p_value, "double")("correlation", "n_obs")
    metrics = {
        "alpha": F.col("alpha"),
        "beta": F.col("beta"),
        "beta_bull": F.col("beta_bull"),
        "beta_bear": F.col("beta_bear"),
        "correlation": F.col("correlation"),
        "r_squared": F.pow("correlation", 2),
        "corr_p_value": F.round(p_value, 4),
        "ann_alpha": F.pow(1 + F.col("alpha"), periods) - 1,
        "tracking_error": F.col("tracking_error"),
        "active_premium": F.col("active_premium"),
        "information_ratio": F.try_divide(
            "active_premium", snap_to_zero(F.col("tracking_error"))
        ),
        "treynor_ratio": F.try_divide("ann_excess", snap_to_zero(F.col("beta"))),
    }
    return fits.select(
        "symbol",
        "n_obs",
        *[snap_to_zero(value).alias(name) for name, value in metrics.items()],
    )


def rolling_risk(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute each asset's volatility, beta and benchmark correlation over a rolling one-year window.

    Spark recomputes a sliding frame for every row, which would aggregate a full year of rows per day.
    Instead, the days are split into one-year blocks, so each rolling sum is a suffix sum of one block
    plus a prefix sum of the next. Nothing is subtracted, so an extreme return causes no residual
    floating-point error after it leaves the window.
    """
    window_size = study.periods_per_year
    returns = join_benchmark_returns(
        clean_returns(spark, data_dir, study), study
    ).select(
        "symbol",
        "trade_date",
        "day_no",
        F.floor((F.col("day_no") - 1) / window_size).alias("block"),
        F.col("paired_ret").alias("y"),
        F.col("paired_bench").alias("x"),
    )

    x, y = F.col("x"), F.col("y")
    terms = {"x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}

    def sum_terms(window: WindowSpec) -> Column:
        sums = [F.sum(term).over(window).alias(name) for name, term in terms.items()]
        return F.struct(F.count(x).over(window).alias("n_obs"), *sums)

    block_window = Window.partitionBy("symbol", "block")
    suffix_window = block_window.orderBy(F.col("day_no").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_window = block_window.orderBy("day_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    lag_window = Window.partitionBy("symbol").orderBy("block", "day_no")
    partial_sums = (
        returns.repartition("symbol")
        .withColumn("rest", sum_terms(suffix_window))
        .withColumn("newer", sum_terms(prefix_window))
        .withColumn("older", F.lag("rest", window_size).over(lag_window))
        .where(F.col("day_no") >= window_size)
    )
    rolling_sums = partial_sums.select(
        "symbol",
        "trade_date",
        *[
            (F.zeroifnull(f"older.{name}") + F.zeroifnull(f"newer.{name}")).alias(name)
            for name in ("n_obs", *terms)
        ],
    )

    # For constant returns, the centred sum of squares is only floating-point error, so treat it as 0.
    n = F.col("n_obs")

    def centred_sum_sq(total: Column, sum_sq: Column) -> Column:
        centred = sum_sq - total * total / n
        return F.when(n >= 2, F.when(centred > 1e-13 * sum_sq, centred).otherwise(0.0))

    sxx = F.col("sxx")
    syy = F.col("syy")
    sxy = F.col("sxy")
    return (
        rolling_sums.withColumns(
            {
                "sxx": centred_sum_sq(x, F.col("xx")),
                "syy": centred_sum_sq(y, F.col("yy")),
            }
        )
        .withColumn("sxy", F.when(syy > 0, F.col("xy") - x * y / n).otherwise(syy))
        .select(
            "symbol",
            "trade_date",
            "n_obs",
            F.sqrt(F.try_divide(syy, n - 1) * window_size).alias("ann_sd"),
            F.try_divide(sxy, sxx).alias("beta"),
            F.try_divide(sxy, F.sqrt(sxx * syy)).alias("correlation"),
        )
    )
