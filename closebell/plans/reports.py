"""Two end-to-end analyses of a sample of symbols, from the raw tables to a directory of CSV reports.

Both clean the entire market, persist its returns and sample from those. All data after sampling
is bounded by the sample size, so each report is written as a single file. Reports are versioned
like tables: a rerun writes a new version that supersedes the previous one.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import annual_measures, snap_to_zero
from closebell.operators import performance
from closebell.operators.cleaning import (
    clean_returns,
    filled_returns,
    collect_return_vectors,
    sample_symbols,
)
from closebell.operators.portfolios import Trial, fit_portfolios, solve_exact_target
from closebell.sources import schemas
from closebell.sources.folders import next_version_path, new_scratch_path
from closebell.study import Study


def store_sample(
    spark: SparkSession, data_dir: str, out_dir: str, study: Study
) -> tuple[list[str], Study]:
    """Sample symbols and write their returns and the benchmark's to the ``sample_returns`` table.

    Returns the sampled symbols and a study configured to read returns from that table.
    """
    if study.stored_returns is None:
        filled_returns(spark, data_dir, out_dir, study)
        study = replace(study, stored_returns=f"{out_dir}/filled_returns")

    symbols = [
        row.symbol
        for row in sample_symbols(spark, data_dir, study).select("symbol").collect()
    ]
    table_path = f"{out_dir}/sample_returns"
    sample = clean_returns(spark, data_dir, study).filter(
        F.col("symbol").isin(*symbols, study.benchmark)
    )
    sample.repartition("symbol").write.parquet(next_version_path(spark, table_path))
    return symbols, replace(study, stored_returns=table_path)


def sample_performance_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Write the sample's performance tables and chart data, and return a summary of each series."""
    out_dir = out_dir or new_scratch_path(spark, "performance-report")
    sampled_symbols, study = store_sample(spark, data_dir, out_dir, study)

    reports = {
        "statistics": performance.return_stats(spark, data_dir, study),
        "distributions": performance.distribution_stats(spark, data_dir, study),
        "annualized_returns": performance.annualized_returns(spark, data_dir, study),
        "cumulative_returns": performance.cumulative_return(spark, data_dir, study),
        "capm": performance.capm_table(spark, data_dir, study),
        "cumulative_chart": performance.cumulative_curve(spark, data_dir, study),
        "drawdown_chart": performance.drawdown_curve(spark, data_dir, study),
        "box_chart": performance.box_stats(spark, data_dir, study),
        "relative_performance_chart": performance.relative_performance(
            spark, data_dir, study
        ),
    }

    @inheritable_thread_target(spark)
    def write_report(name: str) -> None:
        path = next_version_path(spark, f"{out_dir}/{name}_csv")
        reports[name].coalesce(1).write.csv(path, **schemas.CSV_WRITE_OPTIONS)

    # Each report is a single small task, so write them concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(write_report, reports))

    returns = clean_returns(spark, data_dir, study)
    ret = F.col("ret")
    excess = ret - study.risk_free_rate
    bench_excess = F.col("bench_ret") - study.risk_free_rate
    benchmark = returns.filter(F.col("symbol") == study.benchmark).select(
        "day_no", ret.alias("bench_ret")
    )
    max_drawdowns = (
        reports["drawdown_chart"]
        .groupBy("symbol")
        .agg(F.min("drawdown").alias("deepest"))
    )
    summary = (
        returns.join(F.broadcast(benchmark), "day_no", "left")
        .join(F.broadcast(max_drawdowns), "symbol")
        .groupBy("symbol", F.col("symbol").isin(sampled_symbols).alias("sampled"))
        .agg(
            F.count(ret).alias("n_obs"),
            F.avg(ret).alias("mean_ret"),
            F.stddev_samp(ret).alias("stdev"),
            (F.product(1 + ret) - 1).alias("cum_return"),
            *annual_measures(ret, study),
            F.when(F.count(ret) > 0, F.first("deepest")).alias("max_drawdown"),
            F.regr_intercept(excess, bench_excess).alias("alpha"),
            F.regr_slope(excess, bench_excess).alias("beta"),
        )
    )
    metric_cols = [name for name, dtype in summary.dtypes if dtype == "double"]
    return summary.withColumns(
        {name: snap_to_zero(F.col(name)) for name in metric_cols}
    )


def sample_portfolio_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Fit a minimum-variance portfolio to the sample and backtest it against the benchmark.

    Writes the weights, the annualised training metrics and both cumulative holdout return curves,
    and returns one row for the portfolio and one for the benchmark.
    """
    out_dir = out_dir or new_scratch_path(spark, "portfolio-report")
    sampled_symbols, study = store_sample(spark, data_dir, out_dir, study)
    returns = clean_returns(spark, data_dir, study)
    ret = F.col("ret")
    is_holdout = F.col("days_left") < study.holdout_days

    return_vectors = collect_return_vectors(returns)
    constituents = return_vectors.filter(F.col("symbol").isin(sampled_symbols)).select(
        F.lit(1).cast("bigint").alias("portfolio_id"),
        "symbol",
        F.lit(0.0).alias("held_weight"),
    )
    fits = fit_portfolios(
        constituents, return_vectors, study, [Trial.holdout(solve_exact_target, study)]
    )
    weights = fits.select("symbol", "target_return", "weight", "status").checkpoint()
    status = weights.agg(F.first("status")).first()[0] or "empty"

    weighted_ret = F.col("weight") * ret
    portfolio = (
        returns.filter(is_holdout)
        .join(F.broadcast(weights), "symbol")
        .groupBy(F.lit("portfolio").alias("series"), "trade_date")
        .agg(
            F.when(F.count(weighted_ret) == F.count("*"), F.sum(weighted_ret)).alias(
                "ret"
            )
        )
    )
    benchmark = returns.filter(
        is_holdout & (F.col("symbol") == study.benchmark)
    ).select(F.lit("benchmark").alias("series"), "trade_date", "ret")
    test_returns = portfolio.unionByName(benchmark)

    window = (
        Window.partitionBy("series")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    reports = {
        "weights": weights,
        "training_figures": returns.filter(~is_holdout)
        .groupBy("symbol")
        .agg(F.count(ret).alias("n_obs"), *annual_measures(ret, study)),
        "test_curves": test_returns.withColumn(
            "cum_return", F.product(1 + F.zeroifnull(ret)).over(window) - 1
        ),
    }
    for name, report in reports.items():
        path = next_version_path(spark, f"{out_dir}/{name}_csv")
        report.coalesce(1).write.csv(path, **schemas.CSV_WRITE_OPTIONS)

    # Placeholder rows ensure both series are reported even if one has no returns.
    series_names = F.explode(F.lit(["portfolio", "benchmark"]))
    placeholders = spark.range(1, numPartitions=1).select(series_names.alias("series"))
    series_status = F.when(F.col("series") == "portfolio", status).otherwise("ok")
    return (
        test_returns.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("series", series_status.alias("status"))
        .agg(
            F.count(ret).alias("n_days"),
            (F.product(1 + ret) - 1).alias("cum_return"),
            *annual_measures(ret, study),
        )
    )
