"""Models fitted to the price and return series: the market model, risk clusters, and two forecasts.

Each model is fitted from Spark aggregates. At most a few coefficients are collected to the driver.
"""

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.partitioning import number_rows
from closebell.operators.cleaning import clean_returns
from closebell.operators.performance import join_benchmark_returns
from closebell.operators.profiling import month_end_prices
from closebell.sources.folders import ensure_checkpoint_dir
from closebell.study import Study

# A monthly change more than this many median absolute deviations from the series median is treated as
# a data error or an unadjusted split. For normally distributed changes, about five standard deviations.
JUMP_THRESHOLD_DEVIATIONS = 7.5
# Required gain in twice the log-likelihood for each additional price model parameter. A random walk
# exceeds this by chance about once in 5,000 fits, so few models overfit even in a large market.
PARAMETER_PENALTY = 14.0


def market_model_holdout(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Regress each asset on the benchmark over the training period and evaluate on the holdout period.

    ``baseline_rmse`` is the error of always predicting the asset's mean training return.
    """
    returns = join_benchmark_returns(clean_returns(spark, data_dir, study), study)

    is_holdout = F.col("days_left") < study.holdout_days
    bench_ret = F.col("bench_ret")
    train_ret = F.col("train_ret")
    test_ret = F.col("test_ret")
    symbol_window = Window.partitionBy("symbol")
    fitted = returns.select(
        "symbol",
        "bench_ret",
        F.when(~is_holdout, F.col("paired_ret")).alias("train_ret"),
        F.when(is_holdout, F.col("paired_ret")).alias("test_ret"),
    ).withColumns(
        {
            "alpha": F.regr_intercept(train_ret, bench_ret).over(symbol_window),
            "beta": F.regr_slope(train_ret, bench_ret).over(symbol_window),
            "train_mean": F.avg(train_ret).over(symbol_window),
        }
    )

    error = test_ret - F.col("alpha") - F.col("beta") * bench_ret
    baseline_error = test_ret - F.col("train_mean")
    return fitted.groupBy("symbol").agg(
        F.count(train_ret).alias("n_train"),
        F.count(test_ret).alias("n_test"),
        F.first("alpha").alias("alpha"),
        F.first("beta").alias("beta"),
        F.sqrt(F.avg(error * error)).alias("test_rmse"),
        F.avg(error).alias("test_bias"),
        F.sqrt(F.avg(baseline_error * baseline_error)).alias("baseline_rmse"),
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, study: Study = Study(), n_lags: int = 3
) -> DataFrame:
    """Forecast each series' volatility one month ahead for every month of the study's final year.

    The model regresses monthly volatility on its previous ``n_lags`` values. It is pooled across
    all series and trained only on the earlier years.
    """
    ensure_checkpoint_dir(spark)
    monthly_volatility = (
        clean_returns(spark, data_dir, study)
        .groupBy(
            "symbol", F.year("trade_date").alias("y"), F.month("trade_date").alias("m")
        )
        .agg(F.stddev_samp("ret").alias("actual_sd"))
        .filter(F.col("actual_sd").isNotNull())
        .withColumn("month_no", 12 * F.col("y") + F.col("m"))
    )
    lag_window = Window.partitionBy("symbol").orderBy("month_no")
    lags = {
        f"lag_{lag}": F.lag("actual_sd", lag).over(lag_window)
        for lag in range(1, n_lags + 1)
    }
    samples = (
        monthly_volatility.withColumns(
            {**lags, "first_no": F.lag("month_no", n_lags).over(lag_window)}
        )
        .filter(F.col("month_no") - F.col("first_no") == n_lags)
        .checkpoint()
    )

    columns = [*lags, "actual_sd"]
    n_train, means, covariances = (
        samples.filter(F.col("y") < study.end.year)
        .agg(
            F.count("*"),
            F.array([F.avg(column) for column in columns]),
            F.array(
                [
                    F.array([F.covar_pop(lag, column) for column in columns])
                    for lag in lags
                ]
            ),
        )
        .first()
    )
    forecast = F.lit(0.0)
    if n_train:
        covariances = np.array(covariances)
        slopes = np.linalg.lstsq(covariances[:, :-1], covariances[:, -1], rcond=1e-12)[
            0
        ]
        # Round the coefficients so forecasts are reproducible regardless of Spark's summation order.
        forecast = F.lit(round(float(means[-1] - slopes @ means[:-1]), 9))
        for lag, slope in zip(lags, slopes):
            forecast += round(float(slope), 9) * F.col(lag)

    return samples.filter((F.col("y") == study.end.year) & F.lit(n_train > 0)).select(
        "symbol",
        "m",
        "actual_sd",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_sd"),
    )


def k_means(
    points: DataFrame,
    start: Column,
    n_clusters: int,
    n_dims: int,
    max_reassigned: float,
) -> Column:
    """Cluster the ``point`` column with Lloyd's algorithm, using ``start`` as the initial assignment.

    Each iteration runs one aggregation and collects one row per centroid to the driver. Return the
    1-based cluster labels once at most ``max_reassigned`` points are closer to another centroid.
    """

    def squared_distances(centroids: list[list[float]]) -> Column:
        def squared_distance_to(centroid: Column) -> Column:
            squared_diffs = F.zip_with(
                "point", centroid, lambda a, b: (a - b) * (a - b)
            )
            return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

        return F.transform(F.lit(centroids), squared_distance_to)

    def assign_clusters(centroids: list[list[float]]) -> Column:
        distances = squared_distances(centroids)
        return F.array_position(distances, F.array_min(distances))

    # Each iteration counts the reassigned points and recomputes the centroids.
    labels, new_labels = F.lit(0), start
    while True:
        clusters = (
            points.groupBy(new_labels.alias("cluster_no"))
            .agg(
                F.count_if(labels != new_labels).alias("n_moved"),
                F.array([F.avg(F.col("point")[dim]) for dim in range(n_dims)]).alias(
                    "centre"
                ),
            )
            .collect()
        )
        centroids = [cluster.centre for cluster in sorted(clusters)]
        if len(centroids) < n_clusters:
            # Reinitialise an empty cluster at the point farthest from the remaining centroids.
            min_squared_distance = F.array_min(squared_distances(centroids))
            centroids.append(
                points.orderBy(min_squared_distance.desc(), "symbol").first().point
            )
            labels = F.lit(0)
            new_labels = assign_clusters(centroids)
        elif sum(cluster.n_moved for cluster in clusters) <= max_reassigned:
            return labels
        else:
            labels = new_labels
            new_labels = assign_clusters(centroids)


def risk_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    n_clusters: int = 5,
    tolerance: float = 0.005,
) -> DataFrame:
    """Cluster assets by mean return, volatility and beta using k-means.

    The three features are standardised. Lloyd's algorithm is initialised with equal-sized volatility
    buckets instead of random centroids, so the result is deterministic and never worse than those
    buckets. It stops once the fraction of assets that would be reassigned is at most ``tolerance``.
    """
    ensure_checkpoint_dir(spark)
    feature_cols = ["mean_ret", "stdev", "beta"]
    profiles = (
        join_benchmark_returns(clean_returns(spark, data_dir, study), study)
        .groupBy("symbol")
        .agg(
            F.avg("paired_ret").alias("mean_ret"),
            F.stddev_samp("paired_ret").alias("stdev"),
            F.regr_slope("paired_ret", "paired_bench").alias("beta"),
        )
        .dropna()
        .checkpoint()
    )
    n_assets, *feature_stats = profiles.agg(
        F.count("*"),
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in feature_cols],
    ).first()
    if n_assets == 0:
        return profiles.withColumn("cluster_no", F.lit(1))

    # Round so that duplicate series map to the same point regardless of summation order.
    point = F.array(
        [
            F.round((F.col(name) - mean) / stdev, 9) if stdev > 1e-14 else F.lit(0.0)
            for name, (mean, stdev) in zip(feature_cols, feature_stats)
        ]
    )
    n_clusters = min(n_clusters, profiles.select(point).distinct().count())

    # If the assets do not divide evenly, the first buckets each get one extra asset.
    bucket_size, remainder = divmod(n_assets, n_clusters)
    index = F.col("position") - 1
    bucket = F.greatest(
        F.floor(index / (bucket_size + 1)), F.floor((index - remainder) / bucket_size)
    )
    points = (
        number_rows(profiles, ["stdev", "symbol"])
        .select(
            "symbol", *feature_cols, point.alias("point"), (bucket + 1).alias("band")
        )
        .checkpoint()
    )

    cluster_no = k_means(
        points, F.col("band"), n_clusters, len(feature_cols), tolerance * n_assets
    )
    return points.select(
        "symbol", *feature_cols, cluster_no.cast("int").alias("cluster_no")
    )


def fit_price_models(prices: DataFrame) -> DataFrame:
    """Select and fit a model of the monthly change in log price for each symbol.

    Three candidates are compared by penalised likelihood: a random walk, a random walk with ``drift``,
    and an ARIMA(1,1,0) with drift, whose autoregressive coefficient is ``carry`` (Box and Jenkins,
    1970). ``variance`` is the monthly innovation variance. Jumps are excluded from the fit as outliers,
    and a series with less than a year of usable changes falls back to a random walk.
    """
    lag_window = Window.partitionBy("symbol").orderBy("trade_date")
    symbol_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    month_no = 12 * F.year("trade_date") + F.month("trade_date")
    log_ret = F.col("step")
    n_months = F.col("n_months")
    change = F.col("change")
    scaled_ret = log_ret / F.sqrt(n_months)
    deviation = F.col("deviation")
    median_abs_dev = F.percentile(deviation, 0.5).over(symbol_window)
    is_jump = (median_abs_dev > 0) & (
        deviation > JUMP_THRESHOLD_DEVIATIONS * median_abs_dev
    )
    changes = (
        prices.withColumn(
            "step", F.log("price") - F.lag(F.log("price")).over(lag_window)
        )
        .withColumn("n_months", month_no - F.lag(month_no).over(lag_window))
        .withColumn(
            "deviation",
            F.abs(scaled_ret - F.percentile(scaled_ret, 0.5).over(symbol_window)),
        )
        .withColumn("step", F.when(~is_jump, log_ret))
        .withColumn("change", F.when(n_months == 1, log_ret))
        .withColumn("prev_change", F.lag(change).over(lag_window))
    )

    # Compare the models on the same sample: months where both the change and its lag are non-null.
    fits = changes.groupBy("symbol").agg(
        F.max("trade_date").alias("last_date"),
        F.max_by("price", "trade_date").alias("last_price"),
        F.max_by(change, "trade_date").alias("last_change"),
        F.avg(log_ret * log_ret / n_months).alias("walk_variance"),
        F.regr_count(change, "prev_change").alias("n"),
        F.regr_avgy(change, "prev_change").alias("mean_change"),
        F.regr_syy(change, "prev_change").alias("syy"),
        F.regr_sxy(change, "prev_change").alias("sxy"),
        F.regr_slope(change, "prev_change").alias("slope"),
        F.regr_intercept(change, "prev_change").alias("intercept"),
    )
    n = F.col("n")
    slope = F.col("slope")
    mean_change = F.col("mean_change")
    syy = F.col("syy")

    def score_model(sse: Column, n_parameters: int) -> Column:
        deviance = n * F.log(F.greatest(sse / n, F.lit(1e-20)))
        return deviance + n_parameters * PARAMETER_PENALTY

    arima_sse = F.greatest(syy - slope * F.col("sxy"), F.lit(0.0))
    walk_score = score_model(syy + n * mean_change * mean_change, 1)
    drift_score = score_model(syy, 2)
    # Compare ARIMA only with the drift model, since an insignificant drift is shrunk towards zero later.
    prefer_arima = (F.abs(slope) < 0.99) & (score_model(arima_sse, 3) < drift_score)
    model = (
        F.when(n < 12, "random_walk")
        .when(prefer_arima, "arima_110")
        .when(drift_score < walk_score, "drift")
        .otherwise("random_walk")
    )
    is_arima = F.col("model") == "arima_110"
    is_drift = F.col("model") == "drift"
    return fits.withColumn("model", model).withColumns(
        {
            "carry": F.when(is_arima, slope).otherwise(0.0),
            "drift": F.when(is_arima, F.col("intercept") / (1 - slope))
            .when(is_drift, mean_change)
            .otherwise(0.0),
            "variance": F.when(is_arima, arima_sse / (n - 2))
            .when(is_drift, syy / (n - 1))
            .otherwise(F.col("walk_variance")),
        }
    )


def forecast_prices(models: DataFrame, origin: Column, horizon: int) -> DataFrame:
    """Forecast each symbol's price for the ``horizon`` months following the month of ``origin``.

    ``forecast`` is the median predicted price, with the drift shrunk by its noise-to-signal ratio.
    Prediction intervals account for future innovations and drift estimation error, and are null for a
    series with a single price. ``is_stale`` flags a series with no price in the origin month: it may
    be delisted, and its intervals also account for the months since its last price.
    """
    months_stale = F.months_between(F.last_day(origin), F.last_day("last_date")).cast(
        "int"
    )
    n_steps = F.col("months_ahead") + months_stale
    ar_coef = F.col("carry")
    drift_variance = F.try_divide("variance", F.col("n") * (1 - ar_coef) ** 2)
    drift = F.col("drift") * F.greatest(
        1 - F.try_divide(drift_variance, F.col("drift") ** 2), F.lit(0.0)
    )

    def impulse_response(months: Column) -> Column:
        """Return the cumulative effect of a unit shock on the log price after ``months`` months."""
        return (1 - F.pow(ar_coef, months)) / (1 - ar_coef)

    momentum = (
        F.zeroifnull(F.col("last_change") - drift) * ar_coef * impulse_response(n_steps)
    )
    shock_var_factor = F.aggregate(
        F.sequence(F.lit(1), n_steps),
        F.lit(0.0),
        lambda acc, step: acc + impulse_response(step) ** 2,
    )
    has_drift = F.col("model") != "random_walk"
    drift_var_factor = F.when(
        has_drift, (n_steps / (1 - ar_coef)) ** 2 / F.col("n")
    ).otherwise(0.0)
    forecasts = (
        models.withColumn(
            "months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
        )
        .withColumn("forecast", F.col("last_price") * F.exp(n_steps * drift + momentum))
        .withColumn(
            "spread", F.sqrt(F.col("variance") * (shock_var_factor + drift_var_factor))
        )
    )
    bounds = []
    for level in (80, 95):
        factor = F.exp(NormalDist().inv_cdf(0.5 + level / 200) * F.col("spread"))
        bounds.append((F.col("forecast") / factor).alias(f"lower_{level}"))
        bounds.append((F.col("forecast") * factor).alias(f"upper_{level}"))
    return forecasts.select(
        "symbol",
        "months_ahead",
        F.last_day(F.add_months(origin, F.col("months_ahead"))).alias("forecast_month"),
        "model",
        (months_stale > 0).alias("is_stale"),
        "last_date",
        "last_price",
        "forecast",
        *bounds,
    )


def monthly_price_forecast(
    spark: SparkSession, data_dir: str, study: Study = Study(), horizon: int = 12
) -> DataFrame:
    """Forecast month-end stock and index prices after the study, with 80% and 95% prediction intervals.

    Non-positive prices are dropped and duplicates are averaged. See ``fit_price_models`` for the models.
    """
    prices = (
        month_end_prices(spark, data_dir, study)
        .filter(F.col("adj_close") > 0)
        .groupBy("symbol", "trade_date")
        .agg(F.avg("adj_close").alias("price"))
    )
    return forecast_prices(fit_price_models(prices), F.lit(study.end), horizon)


def monthly_forecast_accuracy(
    spark: SparkSession, data_dir: str, study: Study = Study(), horizon: int = 12
) -> DataFrame:
    """Backtest price forecasts on the study's final months and report accuracy by model and horizon.

    Errors are in log price. ``naive_rmse`` is the error of carrying the last price forward, and
    coverage is the fraction of actual prices within each prediction interval.
    """
    prices = (
        month_end_prices(spark, data_dir, study)
        .filter(F.col("adj_close") > 0)
        .groupBy("symbol", "trade_date")
        .agg(F.avg("adj_close").alias("price"))
    )
    origin = F.last_day(F.add_months(F.lit(study.end), -horizon))
    is_train = F.col("trade_date") <= origin
    actuals = prices.filter(~is_train).withColumn(
        "forecast_month", F.last_day("trade_date")
    )

    price = F.col("price")
    in_interval = {
        level: price.between(F.col(f"lower_{level}"), F.col(f"upper_{level}"))
        for level in (80, 95)
    }
    return (
        forecast_prices(fit_price_models(prices.filter(is_train)), origin, horizon)
        .join(actuals, ["symbol", "forecast_month"])
        .groupBy("model", "months_ahead")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.sqrt(F.avg(F.log(price / F.col("forecast")) ** 2)).alias("rmse"),
            F.sqrt(F.avg(F.log(price / F.col("last_price")) ** 2)).alias("naive_rmse"),
            *[
                F.avg(hit.cast("int")).alias(f"coverage_{level}")
                for level, hit in in_interval.items()
            ],
        )
    )
