"""Daily and yearly cross-sectional statistics of the cleaned returns.

Each day or year has a row for every series, so these jobs never process a whole one in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import snap_to_zero
from closebell.functions.partitioning import add_first_position, number_rows
from closebell.operators.cleaning import clean_returns
from closebell.sources import schemas
from closebell.sources.folders import ensure_checkpoint_dir, new_scratch_path
from closebell.study import Study


def market_cross_section(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute daily breadth, dispersion and equal-weight return across stocks, with the benchmark return.

    The median is exact and takes two passes. A quantile sketch first brackets it within the middle
    1% of the day's returns. Returns below the bracket are then counted as one group, those within
    it are counted per value, and a cumulative count locates the median.
    """
    indices = spark.read.schema(schemas.INDICES).parquet(
        f"{data_dir}/eod_indices.parquet"
    )

    index_symbols = indices.select("symbol", F.lit(True).alias("is_index")).distinct()
    is_benchmark = F.col("symbol") == study.benchmark
    ret = F.col("ret")
    labelled_returns = (
        clean_returns(spark, data_dir, study)
        .join(index_symbols, "symbol", "left")
        .select(
            "trade_date",
            F.when(F.col("is_index").isNull() & ~is_benchmark, ret).alias("ret"),
            F.when(is_benchmark, ret).alias("bench_ret"),
        )
    )
    path = new_scratch_path(spark, "stock-returns")
    labelled_returns.write.parquet(path)
    returns = spark.read.schema(labelled_returns.schema).parquet(path)

    daily_stats = (
        returns.groupBy("trade_date")
        .agg(
            F.count(ret).alias("n_stocks"),
            F.count_if(ret > 0).alias("n_up"),
            F.count_if(ret < 0).alias("n_down"),
            F.avg(ret).alias("mean_ret"),
            F.stddev_samp(ret).alias("stdev"),
            F.max("bench_ret").alias("bench_ret"),
            F.percentile_approx(ret, [0.495, 0.505], accuracy=1000).alias("bracket"),
        )
        .checkpoint()
    )

    lower_bound = F.col("bracket")[0]
    upper_bound = F.col("bracket")[1]
    n_stocks = F.col("n_stocks")
    rank_window = (
        Window.partitionBy("trade_date")
        .orderBy(F.asc_nulls_first("value"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lower_median = F.min(F.when(2 * F.col("last_rank") >= n_stocks, F.col("value")))
    upper_median = F.min(F.when(2 * F.col("last_rank") > n_stocks, F.col("value")))
    medians = (
        returns.join(
            F.broadcast(daily_stats.select("trade_date", "n_stocks", "bracket")),
            "trade_date",
        )
        .filter(ret <= upper_bound)
        .groupBy(
            "trade_date", "n_stocks", F.when(ret >= lower_bound, ret).alias("value")
        )
        .count()
        .withColumn("last_rank", F.sum("count").over(rank_window))
        .groupBy("trade_date")
        .agg(((lower_median + upper_median) / 2).alias("median_ret"))
    )

    # Only one row per day remains, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_stats.join(F.broadcast(medians), "trade_date", "left").select(
        "trade_date",
        "n_stocks",
        "n_up",
        "n_down",
        "mean_ret",
        "median_ret",
        "stdev",
        (F.product(1 + F.zeroifnull("mean_ret")).over(cumulative_window) - 1).alias(
            "cum_return"
        ),
        "bench_ret",
    )


def yearly_return_ranking(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Rank all series by compounded return per year, and compute the excess return over the benchmark.

    Returns that are equal when rounded to eight decimals tie and leave gaps in the ranking, as in SQL ``RANK``.
    """
    ensure_checkpoint_dir(spark)
    yearly_returns = (
        clean_returns(spark, data_dir, study)
        .filter(F.col("ret").isNotNull())
        .groupBy("symbol", F.year("trade_date").alias("y"))
        .agg(
            F.count("*").alias("n_obs"),
            (F.product(1 + F.col("ret")) - 1).alias("year_return"),
        )
        .withColumn("score", F.round("year_return", 8))
        .checkpoint()
    )
    numbered_returns = number_rows(yearly_returns, ["y", F.desc("score"), "symbol"])

    bench_return = F.when(F.col("symbol") == study.benchmark, F.col("year_return"))
    yearly_stats = numbered_returns.groupBy("y").agg(
        F.min("position").alias("first_of_year"),
        F.max(bench_return).alias("bench_return"),
    )
    return (
        add_first_position(numbered_returns, ["y", "score"])
        .join(F.broadcast(yearly_stats), "y")
        .select(
            "symbol",
            "y",
            "n_obs",
            snap_to_zero(F.col("year_return")).alias("year_return"),
            snap_to_zero(F.col("year_return") - F.col("bench_return")).alias(
                "excess_return"
            ),
            (F.col("first_position") - F.col("first_of_year") + 1).alias("place"),
        )
    )
