"""Minimum-variance portfolios (Markowitz, 1952), their backtests, and the risk of held portfolios.

A portfolio's assets are its members that pass cleaning. Each asset's returns are stored as one
array, so shuffles move one row per holding instead of one per holding and day. Weights are fitted
on the training days on which all assets have a return, and are then held fixed, which implies daily
rebalancing. A portfolio that cannot be solved is flagged with a status and does not fail the job.

The outlier filter runs on the full period, including the test days, before any portfolio is fitted.
Backtests therefore carry some look-ahead bias: they never hold a series with a later outlier.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import (
    annual_measures,
    compound_rate,
    finite_or_null,
    snap_to_zero,
)
from closebell.functions.partitioning import replicate_to_tiles, estimate_num_tasks
from closebell.operators.cleaning import (
    align_and_fill,
    clean_returns,
    load_daily_prices,
    collect_return_vectors,
)
from closebell.sources import schemas
from closebell.sources.calendars import build_day_index, trading_days
from closebell.sources.folders import next_version_path, new_scratch_path
from closebell.study import Study

# A covariance matrix is singular if its smallest eigenvalue is at most this fraction of its largest.
SINGULAR_RATIO = 1e-10
# Mean returns within this tolerance differ only by floating-point summation order.
MEAN_TOLERANCE = 1e-15

# These only affect task sizing: portfolios per salted copy of a series, assets per block of a large
# portfolio, and holdings (with their series) sorted per task.
HOLDERS_PER_SALT = 200
ASSETS_PER_BLOCK = 500
HOLDINGS_PER_TASK = 10_000

# Maps (means, covariance matrix, target return) to weights, or to None if the problem is infeasible.
Solver = Callable[[np.ndarray, np.ndarray, float], np.ndarray | None]

FITS_SCHEMA = (
    "portfolio_id bigint, symbol string, n_assets bigint, trial int, target_return double, "
    "status string, weight double, target_binds boolean, portfolio_sd double, rets array<double>"
)


class Trial(NamedTuple):
    """Configuration for one portfolio fit: the solver, the training window and the test window.

    If ``solve`` is None, equal weights are used, which require neither moments nor a target.
    """

    solve: Solver | None
    training: slice
    testing: slice
    needs_target: bool = True

    @classmethod
    def holdout(
        cls, solver: Solver | None, study: Study, needs_target: bool = True
    ) -> "Trial":
        return cls(
            solver,
            slice(-study.holdout_days),
            slice(-study.holdout_days, None),
            needs_target,
        )


def load_holdings(members: DataFrame, return_vectors: DataFrame) -> DataFrame:
    """Return one row per portfolio and asset with ``held_weight``, ``n_assets`` and its series columns.

    Weights are summed across lots of the same asset. Widely held symbols skew the join, so it is
    salted: each series is replicated once per few hundred holders, and each portfolio joins one copy.
    """
    assets = (
        members.groupBy("portfolio_id", "symbol")
        .agg(F.sum(finite_or_null("held_weight")).alias("held_weight"))
        .join(return_vectors.select("symbol"), "symbol", "left_semi")
    )
    asset_counts = assets.groupBy("portfolio_id").agg(F.count("*").alias("n_assets"))
    salt_counts = members.groupBy("symbol").agg(
        F.ceil(F.count("*") / HOLDERS_PER_SALT).alias("n_copies")
    )

    salted_vectors = return_vectors.join(salt_counts, "symbol").select(
        *return_vectors.columns,
        F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1)).alias("copy_no"),
    )
    return (
        assets.join(asset_counts, "portfolio_id")
        .join(salt_counts, "symbol")
        .withColumn("copy_no", F.pmod(F.xxhash64("portfolio_id"), "n_copies"))
        .join(salted_vectors, ["symbol", "copy_no"])
        .drop("n_copies", "copy_no")
    )


def training_returns(study: Study) -> Column:
    """Return the ``rets`` array without the holdout period."""
    return F.slice("rets", 1, F.greatest(F.size("rets") - study.holdout_days, F.lit(0)))


def sum_weighted_returns(holdings: DataFrame, *keys: str) -> DataFrame:
    """Sum ``weight`` times ``rets`` across holdings, grouped by ``keys`` and ``step``.

    ``step`` is the day's 1-based array position. As in a matrix product, a day's ``ret`` is null
    if any holding lacks a return or a weight, and ``n_missing`` counts those holdings.
    """
    weighted_return = F.col("weight") * F.col("asset_ret")
    return (
        holdings.select(
            *keys, "weight", F.posexplode("rets").alias("index", "asset_ret")
        )
        .groupBy(*keys, (F.col("index") + 1).alias("step"))
        .agg(
            F.sum(weighted_return).alias("ret"),
            F.count_if(weighted_return.isNull()).alias("n_missing"),
        )
        .withColumn("ret", F.when(F.col("n_missing") == 0, F.col("ret")))
    )


def centre(returns: np.ndarray) -> np.ndarray:
    """Demean each row, shifting it by its first value beforehand so constant rows become exactly 0."""
    deviations = returns - returns[:, :1]
    deviations -= deviations.mean(axis=1, keepdims=True)
    return deviations


def training_moments(
    returns: np.ndarray, n_assets: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the means and sample covariance of an asset-by-day matrix, or None if the covariance is singular."""
    complete_returns = returns[:, ~np.isnan(returns).any(axis=0)]
    n_days = complete_returns.shape[1]
    if n_assets >= n_days:
        return None
    deviations = centre(complete_returns)
    covariance = deviations @ deviations.T / (n_days - 1)
    if not np.isfinite(covariance).all():
        return None
    eigenvalues = np.linalg.eigvalsh(covariance)
    if eigenvalues[0] <= SINGULAR_RATIO * eigenvalues[-1]:
        return None
    return complete_returns.mean(axis=1), covariance


def solve_two_fund_portfolios(
    means: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the two portfolios that span the efficient frontier (Merton, 1972).

    The first is the global minimum-variance (GMV) portfolio, whose weights sum to 1. The second, the
    tilt, is the minimum-variance portfolio with weights summing to 0 and a mean return of 1. The
    tilt is None if all means are equal.
    """
    gmv_weights = np.linalg.solve(covariance, np.ones(len(means)))
    gmv_weights /= gmv_weights.sum()
    if np.ptp(means) <= MEAN_TOLERANCE:
        return gmv_weights, None
    excess = means - gmv_weights @ means
    tilt = np.linalg.solve(covariance, excess)
    return gmv_weights, tilt / (tilt @ excess)


def solve_exact_target(
    means: np.ndarray, covariance: np.ndarray, target: float
) -> np.ndarray | None:
    """Return minimum-variance weights that earn exactly the target, allowing short positions."""
    gmv_weights, tilt = solve_two_fund_portfolios(means, covariance)
    return None if tilt is None else gmv_weights + (target - gmv_weights @ means) * tilt


def solve_floor_target(
    means: np.ndarray, covariance: np.ndarray, target: float
) -> np.ndarray | None:
    """Return minimum-variance weights that earn at least the target, allowing short positions."""
    gmv_weights, _ = solve_two_fund_portfolios(means, covariance)
    if gmv_weights @ means >= target - MEAN_TOLERANCE:
        return gmv_weights
    return solve_exact_target(means, covariance, target)


def solve_long_only(
    means: np.ndarray, covariance: np.ndarray, target: float
) -> np.ndarray | None:
    """Return long-only minimum-variance weights that earn exactly the target.

    Uses the primal active-set method (Nocedal and Wright, chapter 16). It starts from a mix of the
    lowest- and highest-mean assets and steps towards the optimum over the free set. An asset whose
    weight reaches 0 leaves the free set. At each subproblem optimum, the asset that would lower the
    variance fastest enters, until no asset would. Weights are returned only when this optimality
    condition holds.

    To prevent cycling, no asset enters twice from the same free set. Raises ArithmeticError if
    rounding error exhausts the candidates before the optimum is reached.
    """
    excess = np.where(np.abs(means - target) <= MEAN_TOLERANCE, 0.0, means - target)
    min_idx = excess.argmin()
    max_idx = excess.argmax()
    if excess[min_idx] > 0 or excess[max_idx] < 0:
        return None

    weights = np.zeros(len(means))
    if excess[min_idx] < 0 < excess[max_idx]:
        excess /= excess[max_idx] - excess[min_idx]
        eligible = np.full(len(means), True)
        weights[[min_idx, max_idx]] = excess[max_idx], -excess[min_idx]
    else:
        # The target is the lowest or highest mean, so only assets with that mean can be held.
        eligible = excess == 0
        weights[eligible.argmax()] = 1.0
    is_free = weights > 0

    tried_by_free_set = defaultdict(list)
    while True:
        candidate = np.zeros(len(means))
        gmv_weights, tilt = solve_two_fund_portfolios(
            excess[is_free], covariance[np.ix_(is_free, is_free)]
        )
        candidate[is_free] = (
            gmv_weights
            if tilt is None
            else gmv_weights - (gmv_weights @ excess[is_free]) * tilt
        )
        if np.count_nonzero(excess[is_free]) == 1:
            # A single asset with nonzero excess return cannot be offset, so its weight is exactly 0.
            candidate[excess != 0] = 0.0

        negative_idx = np.flatnonzero(candidate < -1e-12)
        if negative_idx.size:
            step_sizes = weights[negative_idx] / (
                weights[negative_idx] - candidate[negative_idx]
            )
            weights += step_sizes.min() * (candidate - weights)
            is_free[negative_idx[step_sizes.argmin()]] = False
            continue

        weights = candidate
        marginal_risk = covariance @ weights
        constraints = np.column_stack([np.ones(len(means)), excess])
        multipliers = np.linalg.lstsq(
            constraints[is_free], marginal_risk[is_free], rcond=None
        )[0]
        gain = np.where(
            eligible & ~is_free, constraints @ multipliers - marginal_risk, 0.0
        )
        if gain.max() <= 1e-10 * (weights @ marginal_risk):
            return np.where(weights < 1e-9, 0.0, weights)

        tried_assets = tried_by_free_set[is_free.tobytes()]
        gain[tried_assets] = 0.0
        if gain.max() <= 0:
            raise ArithmeticError(
                "rounding keeps the long-only weights from their optimum"
            )
        tried_assets.append(gain.argmax())
        is_free[gain.argmax()] = True


def solve_within_limits(
    means: np.ndarray,
    covariance: np.ndarray,
    target: float,
    lowest: float,
    highest: float,
) -> np.ndarray | None:
    """Return minimum-variance weights in ``[lowest, highest]`` that earn exactly the target.

    Uses the dual method of Goldfarb and Idnani (1983), which needs no feasible starting point. From the
    optimum without bounds, it moves the weight with the largest violation onto its bound, dropping any active
    bound whose Lagrange multiplier falls to 0. Returns None (infeasible) if no step can move that weight.
    """
    excess = np.where(np.abs(means - target) <= MEAN_TOLERANCE, 0.0, means - target)
    if excess.any() and np.ptp(excess) <= MEAN_TOLERANCE:
        return None

    # In whitened coordinates the variance is a squared norm and each step is a projection.
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance / covariance.diagonal().mean())
    )
    normals = [whitening.sum(axis=1)] + (
        [whitening @ excess / np.ptp(excess)] if excess.any() else []
    )
    n_equalities = len(normals)
    multipliers = np.zeros(len(normals))
    weights = (
        whitening.T
        @ np.linalg.lstsq(np.array(normals), [1.0, 0.0][:n_equalities], rcond=None)[0]
    )

    violated_idx = None
    for _ in range(100 * len(means)):
        if violated_idx is None:
            violations = np.maximum(lowest - weights, weights - highest)
            if violations.max() <= 1e-10:
                return weights.clip(lowest, highest)
            violated_idx = violations.argmax()
            new_multiplier = 0.0
            bound, sign = (
                (lowest, 1) if weights[violated_idx] < lowest else (highest, -1)
            )

        normal = sign * whitening[:, violated_idx]
        active_normals = np.array(normals).T
        dual_direction = np.linalg.lstsq(active_normals, normal, rcond=None)[0]
        direction = normal - active_normals @ dual_direction
        can_move = direction @ direction > 1e-18 * (normal @ normal)
        full_step = (
            sign * (bound - weights[violated_idx]) / (direction @ direction)
            if can_move
            else math.inf
        )
        can_drop = (dual_direction > 1e-12) & (
            np.arange(len(dual_direction)) >= n_equalities
        )
        partial_steps = np.divide(
            multipliers,
            dual_direction,
            out=np.full(len(dual_direction), math.inf),
            where=can_drop,
        )
        step = min(full_step, partial_steps.min())
        if step == math.inf:
            return None

        weights = weights + can_move * step * (whitening.T @ direction)
        multipliers = multipliers - step * dual_direction
        new_multiplier = new_multiplier + step
        if step == full_step:
            normals = [*normals, normal]
            multipliers = np.append(multipliers, new_multiplier)
            violated_idx = None
        else:
            del normals[partial_steps.argmin()]
            multipliers = np.delete(multipliers, partial_steps.argmin())
    raise ArithmeticError("rounding keeps the limited weights from their optimum")


def group_by_portfolio_bounded(holdings: DataFrame) -> GroupedData:
    """Group holdings by portfolio, limiting each group's size to roughly the number of days.

    A portfolio with more assets than days is split into hash buckets. Its covariance matrix is
    rank-deficient, which each bucket can detect independently from ``n_assets``.
    """
    n_buckets = F.ceil(F.col("n_assets") / F.size("rets"))
    return holdings.withColumn(
        "piece", F.pmod(F.xxhash64("symbol"), n_buckets)
    ).groupBy("portfolio_id", "piece")


def run_trial(
    trial: Trial, returns: np.ndarray, n_assets: int, target: float | None
) -> tuple:
    """Run one fit and return its status, weights, whether the target is binding, and daily volatility."""
    null_result = ([None] * len(returns), None, None)
    if trial.solve is None:
        return "ok", [1 / n_assets] * len(returns), None, None
    moments = training_moments(returns[:, trial.training], n_assets)
    if moments is None:
        return "singular", *null_result
    try:
        weights = (
            None
            if trial.needs_target and target is None
            else trial.solve(*moments, target)
        )
    except ArithmeticError:
        return "unconverged", *null_result
    if weights is None:
        return "infeasible", *null_result

    means, covariance = moments
    is_binding = trial.needs_target and bool(
        solve_two_fund_portfolios(means, covariance)[0] @ means
        < target - MEAN_TOLERANCE
    )
    return "ok", weights, is_binding, math.sqrt(weights @ covariance @ weights)


def fit_portfolios(
    members: DataFrame, return_vectors: DataFrame, study: Study, trials: list[Trial]
) -> DataFrame:
    """Fit every portfolio in every trial, returning a ``FITS_SCHEMA`` row per portfolio, trial and asset.

    ``trial`` is the index into ``trials``. The target is the benchmark's mean training return.
    ``rets`` holds the asset's test returns, which are never passed to the solver.
    """
    benchmark = (
        return_vectors.where(F.col("symbol") == study.benchmark)
        .agg(F.first("rets"))
        .first()[0]
    )
    bench_rets = np.array(benchmark or [], dtype=float)
    targets = []
    for trial in trials:
        valid_rets = bench_rets[trial.training][~np.isnan(bench_rets[trial.training])]
        targets.append(float(valid_rets.mean()) if valid_rets.size else None)

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("symbol")
        returns = np.stack(group["rets"].to_numpy())

        def repeat_scalar(value: object, dtype: pa.DataType) -> pa.Array:
            return pa.repeat(pa.scalar(value, dtype), len(group))

        fits = []
        for trial_idx, (trial, target) in enumerate(zip(trials, targets)):
            status, weights, is_binding, volatility = run_trial(
                trial, returns, group["n_assets"][0].as_py(), target
            )
            columns = {
                "portfolio_id": group["portfolio_id"],
                "symbol": group["symbol"],
                "n_assets": group["n_assets"],
                "trial": repeat_scalar(trial_idx, pa.int32()),
                "target_return": repeat_scalar(target, pa.float64()),
                "status": repeat_scalar(status, pa.string()),
                "weight": pa.array(weights, pa.float64()),
                "target_binds": repeat_scalar(is_binding, pa.bool_()),
                "portfolio_sd": repeat_scalar(volatility, pa.float64()),
                "rets": pa.array(
                    list(returns[:, trial.testing]),
                    pa.list_(pa.float64()),
                    from_pandas=True,
                ),
            }
            fits.append(pa.table(columns))
        return pa.concat_tables(fits).combine_chunks()

    return group_by_portfolio_bounded(
        load_holdings(members, return_vectors)
    ).applyInArrow(fit_group, FITS_SCHEMA)


def score_trials(fits: DataFrame, study: Study) -> DataFrame:
    """Return the status, test return count and annualised metrics for each portfolio and trial."""
    # Use a single null return so unsolved portfolios and empty test periods are not dropped by the explode.
    is_testable = (F.col("status") == "ok") & (F.size("rets") > 0)
    holdings = fits.withColumn(
        "rets", F.when(is_testable, F.col("rets")).otherwise(F.array(F.lit(None)))
    )
    return (
        sum_weighted_returns(holdings, "portfolio_id", "trial", "status")
        .groupBy("portfolio_id", "trial", "status")
        .agg(F.count("ret").alias("n_days"), *annual_measures(F.col("ret"), study))
    )


def min_variance_weights(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute each portfolio's minimum-variance weights, targeting the benchmark's mean training return.

    ``status`` is ``ok``, ``singular`` (too few days, or collinear assets) or ``infeasible``
    (no target, or all assets have the same mean return). Weights are null unless it is ``ok``.
    """
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    return_vectors = collect_return_vectors(clean_returns(spark, data_dir, study))
    fits = fit_portfolios(
        members, return_vectors, study, [Trial.holdout(solve_exact_target, study)]
    )
    return fits.select("portfolio_id", "symbol", "target_return", "weight", "status")


def floor_target_weights(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute minimum-variance weights that earn at least the target, and flag whether it is binding."""
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    return_vectors = collect_return_vectors(clean_returns(spark, data_dir, study))
    fits = fit_portfolios(
        members, return_vectors, study, [Trial.holdout(solve_floor_target, study)]
    )
    return fits.select("portfolio_id", "symbol", "weight", "target_binds", "status")


def long_only_weights(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    min_weight: float = 0.0,
    max_weight: float = 1.0,
) -> DataFrame:
    """Compute long-only minimum-variance weights at the target, and the resulting daily volatility.

    Set ``min_weight`` and ``max_weight`` to apply different bounds, for example to cap a position at 20%
    or to allow small short positions. A portfolio that cannot satisfy the bounds is ``infeasible``.
    """
    if not min_weight <= max_weight:
        raise ValueError("min_weight must not be above max_weight")
    solver = partial(solve_within_limits, lowest=min_weight, highest=max_weight)
    if min_weight == 0 and max_weight >= 1:
        solver = solve_long_only
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    return_vectors = collect_return_vectors(clean_returns(spark, data_dir, study))
    fits = fit_portfolios(
        members, return_vectors, study, [Trial.holdout(solver, study)]
    )
    return fits.select("portfolio_id", "symbol", "weight", "portfolio_sd", "status")


def rebalance_trades(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute the trades that rebalance each solvable portfolio from its held to its minimum-variance weights.

    A positive ``trade_weight`` is a buy, and positions that did not pass cleaning are closed. ``turnover``
    is half the sum of a portfolio's absolute trades, and ``net_purchase`` is their signed sum.
    """
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    trades = (
        members.where(F.col("symbol").isNotNull())
        .groupBy("portfolio_id", "symbol")
        .agg(F.zeroifnull(F.sum(finite_or_null("held_weight"))).alias("current_weight"))
        .join(
            min_variance_weights(spark, data_dir, study),
            ["portfolio_id", "symbol"],
            "left",
        )
        .withColumn("target_weight", F.zeroifnull("weight"))
        .withColumn("trade_weight", F.col("target_weight") - F.col("current_weight"))
        .checkpoint()
    )
    totals = trades.groupBy("portfolio_id").agg(
        F.bool_or(F.col("status") == "ok").alias("solved"),
        (F.sum(F.abs("trade_weight")) / 2).alias("turnover"),
        F.sum("trade_weight").alias("net_purchase"),
    )
    # Materialise the totals so Spark can split the skewed join partition of a very large portfolio.
    path = new_scratch_path(spark, "trade-totals")
    totals.where(F.col("solved")).write.parquet(path)

    # The solver leaves rounding errors of up to about 1e-8 where the exact result is zero.
    amount_cols = [
        F.when(F.abs(name) < 1e-8, 0.0).otherwise(F.col(name)).alias(name)
        for name in (
            "current_weight",
            "target_weight",
            "trade_weight",
            "turnover",
            "net_purchase",
        )
    ]
    solved_totals = spark.read.schema(totals.schema).parquet(path)
    return trades.join(solved_totals, "portfolio_id").select(
        "portfolio_id", "symbol", *amount_cols
    )


def efficient_frontier(
    spark: SparkSession, data_dir: str, study: Study = Study(), n_points: int = 11
) -> DataFrame:
    """Compute each solvable portfolio's minimum daily volatility at evenly spaced target returns.

    Targets start at the global minimum-variance portfolio's mean and increase by up to the range
    (max minus min) of the asset means.
    """
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    return_vectors = collect_return_vectors(clean_returns(spark, data_dir, study))

    benchmark = return_vectors.where(F.col("symbol") == study.benchmark)
    has_target = (
        benchmark.where(F.array_max(training_returns(study)).isNotNull()).count() > 0
    )

    def compute_frontier(group: pa.Table) -> pa.Table:
        returns = np.stack(group.sort_by("symbol")["rets"].to_numpy())
        moments = training_moments(
            returns[:, : -study.holdout_days], group["n_assets"][0].as_py()
        )
        gmv_weights, tilt = (
            solve_two_fund_portfolios(*moments)
            if moments and has_target
            else (None, None)
        )
        target_returns = volatilities = exposures = np.empty(0)
        if tilt is not None:
            means, covariance = moments
            return_offsets = np.linspace(0, np.ptp(means), n_points)
            weights = gmv_weights + np.outer(return_offsets, tilt)
            target_returns = gmv_weights @ means + return_offsets
            volatilities = np.sqrt(((weights @ covariance) * weights).sum(axis=1))
            exposures = np.abs(weights).sum(axis=1)
        points = {
            "portfolio_id": pa.repeat(group["portfolio_id"][0], len(target_returns)),
            "point_no": np.arange(len(target_returns), dtype=np.int32),
            "mean_ret": target_returns,
            "stdev": volatilities,
            "gross_exposure": exposures,
        }
        return pa.table(points)

    return group_by_portfolio_bounded(
        load_holdings(members, return_vectors)
    ).applyInArrow(
        compute_frontier,
        "portfolio_id bigint, point_no int, mean_ret double, stdev double, gross_exposure double",
    )


def asset_moments(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    block_size: int = ASSETS_PER_BLOCK,
) -> DataFrame:
    """Compute training means, covariance and correlation for each pair of assets in a portfolio.

    All pairs in a portfolio use the same days: those on which every asset has a return.
    A large portfolio's matrix is computed in tiles, so those days are determined up front.
    """
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    return_vectors = collect_return_vectors(clean_returns(spark, data_dir, study))

    null_indices = F.array_compact(
        F.transform("rets", lambda ret, index: F.when(ret.isNull(), index))
    )
    training_vectors = return_vectors.withColumn(
        "rets", training_returns(study)
    ).withColumn("gaps", null_indices)
    holdings = load_holdings(members, training_vectors)
    incomplete_days = (
        holdings.select("portfolio_id", F.explode("gaps").alias("index"))
        .groupBy("portfolio_id")
        .agg(F.collect_set("index").alias("unusable"))
    )

    def compute_tile_moments(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("symbol")
        returns = np.stack(tile["rets"].to_numpy())
        returns = np.delete(returns, tile["unusable"][0].as_py() or [], axis=1)
        n_assets, n_days = returns.shape
        means = returns.mean(axis=1) if n_days else np.full(n_assets, np.nan)
        covariance = np.full((n_assets, n_assets), np.nan)
        if n_days >= 2:
            deviations = centre(returns)
            covariance = deviations @ deviations.T / (n_days - 1)

        a, b = np.triu_indices(n_assets)
        if tile["low_block"][0] != tile["high_block"][0]:
            blocks = tile["block"].to_numpy()
            is_cross_block = blocks[a] != blocks[b]
            a, b = a[is_cross_block], b[is_cross_block]
        scale = np.sqrt(covariance[a, a] * covariance[b, b])
        correlation = covariance[a, b] / np.where(scale > 0, scale, np.nan)
        pairs = {
            "portfolio_id": tile["portfolio_id"].take(a),
            "symbol_a": tile["symbol"].take(a),
            "symbol_b": tile["symbol"].take(b),
            "n_days": np.full(len(a), n_days, dtype=np.int64),
            "mean_a": pa.array(means[a], from_pandas=True),
            "mean_b": pa.array(means[b], from_pandas=True),
            "covariance": pa.array(covariance[a, b], from_pandas=True),
            "correlation": pa.array(correlation, from_pandas=True),
        }
        return pa.table(pairs)

    n_blocks = F.ceil(F.col("n_assets") / block_size)
    return (
        replicate_to_tiles(
            holdings.join(incomplete_days, "portfolio_id", "left"), n_blocks
        )
        .groupBy("portfolio_id", "tile_no")
        .applyInArrow(
            compute_tile_moments,
            "portfolio_id bigint, symbol_a string, symbol_b string, n_days bigint, "
            "mean_a double, mean_b double, covariance double, correlation double",
        )
    )


def held_portfolio_returns(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute each portfolio's daily returns from its held weights, which are not normalised."""
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )
    return_vectors = collect_return_vectors(clean_returns(spark, data_dir, study))

    # Co-locate each portfolio's assets so daily returns are partially aggregated before the shuffle.
    block = F.pmod(F.xxhash64("symbol"), F.ceil(F.col("n_assets") / ASSETS_PER_BLOCK))
    holdings = (
        load_holdings(
            members.where(finite_or_null("held_weight").isNotNull()), return_vectors
        )
        .repartition("portfolio_id", block)
        .withColumnRenamed("held_weight", "weight")
    )
    day_index = build_day_index(
        spark, trading_days(calendar, study, study.monthly), study
    )
    return (
        sum_weighted_returns(holdings, "portfolio_id")
        .join(F.broadcast(day_index), F.col("step") == F.col("day_no"))
        .select("portfolio_id", "trade_date", "ret", "n_missing")
    )


def compute_portfolio_covariances(holdings: DataFrame, n_holdings: int) -> DataFrame:
    """Return each holding's ``weight``, its ``covariance`` with the portfolio and the portfolio ``variance``.

    Each task processes whole portfolios, so each holding's series is shuffled once.
    """

    def compute_covariances(portfolio: pa.Table) -> pa.Table:
        returns = np.stack(portfolio["rets"].to_numpy())
        complete_returns = returns[:, ~np.isnan(returns).any(axis=0)]
        moments = pa.nulls(len(portfolio) + 1, pa.float64())
        if complete_returns.shape[1] > 1:
            # Unlike a matrix product, this rounds each term before summing, so a perfect hedge cancels exactly.
            portfolio_returns = (
                portfolio["weight"].to_numpy()[:, None] * complete_returns
            ).sum(axis=0)
            deviations = centre(np.vstack([portfolio_returns, complete_returns]))
            moments = pa.array(
                deviations @ deviations[0] / (complete_returns.shape[1] - 1)
            )
        assets = portfolio.drop_columns("rets").append_column("covariance", moments[1:])
        return assets.append_column("variance", pa.repeat(moments[0], len(portfolio)))

    schema = "portfolio_id bigint, symbol string, weight double, covariance double, variance double"
    return (
        holdings.select("portfolio_id", "symbol", "weight", "rets")
        .repartition(
            estimate_num_tasks(holdings, n_holdings, HOLDINGS_PER_TASK), "portfolio_id"
        )
        .groupBy("portfolio_id")
        .applyInArrow(compute_covariances, schema)
    )


def compute_portfolio_covariances_blocked(holdings: DataFrame) -> DataFrame:
    """Like ``compute_portfolio_covariances``, but sums returns by block to support any portfolio size."""
    block = F.pmod(F.xxhash64("symbol"), F.ceil(F.col("n_assets") / ASSETS_PER_BLOCK))
    portfolios = (
        sum_weighted_returns(
            holdings.repartition("portfolio_id", block), "portfolio_id"
        )
        .groupBy("portfolio_id")
        .agg(
            F.var_samp("ret").alias("variance"),
            F.sort_array(F.collect_list(F.struct("step", "ret")))["ret"].alias(
                "portfolio_rets"
            ),
        )
    )
    return (
        holdings.join(portfolios, "portfolio_id", "left")
        .select("*", F.posexplode_outer("rets").alias("index", "asset_ret"))
        .groupBy("portfolio_id", "symbol")
        .agg(
            F.first("weight").alias("weight"),
            F.first("variance").alias("variance"),
            F.covar_samp("asset_ret", F.get("portfolio_rets", "index")).alias(
                "covariance"
            ),
        )
    )


def portfolio_risk_shares(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute each asset's share of its portfolio's training variance under the held weights.

    An asset's risk contribution is its weight times its covariance with the portfolio return. This
    equals the usual sum over the covariance matrix, but avoids computing pairwise covariances.
    """
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    return_vectors = collect_return_vectors(clean_returns(spark, data_dir, study))

    holdings = load_holdings(
        members, return_vectors.withColumn("rets", training_returns(study))
    ).withColumn("weight", F.coalesce("held_weight", F.lit(0.0)))
    lot_counts = members.groupBy("portfolio_id").count()
    n_lots, max_lots = lot_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    is_large = F.col("n_assets") > ASSETS_PER_BLOCK
    moments = compute_portfolio_covariances(holdings.where(~is_large), n_lots)
    if max_lots > ASSETS_PER_BLOCK:
        moments = moments.unionByName(
            compute_portfolio_covariances_blocked(holdings.where(is_large))
        )
    return moments.select(
        "portfolio_id",
        "symbol",
        "weight",
        F.try_divide(F.col("weight") * F.col("covariance"), "variance").alias(
            "risk_share"
        ),
        F.sqrt(study.periods_per_year * F.col("variance")).alias("portfolio_ann_sd"),
    )


def portfolio_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Fit every portfolio and compare it with the benchmark over the holdout period.

    Writes the ``weights`` and ``comparison`` tables and returns the latter. A portfolio with no
    assets has the status ``empty``.
    """
    out_dir = out_dir or new_scratch_path(spark, "backtest")
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    return_vectors = collect_return_vectors(clean_returns(spark, data_dir, study))

    fits = fit_portfolios(
        members, return_vectors, study, [Trial.holdout(solve_exact_target, study)]
    ).checkpoint()
    weights = fits.select("portfolio_id", "symbol", "target_return", "weight", "status")
    weights.write.parquet(next_version_path(spark, f"{out_dir}/weights"))

    results = (
        sum_weighted_returns(fits.where(F.col("status") == "ok"), "portfolio_id")
        .groupBy("portfolio_id")
        .agg(F.count("ret").alias("n_days"), *annual_measures(F.col("ret"), study))
    )
    benchmark = (
        return_vectors.where(F.col("symbol") == study.benchmark)
        .select(
            F.size("rets").alias("n_days"), F.posexplode("rets").alias("index", "ret")
        )
        .where(F.col("index") >= F.col("n_days") - study.holdout_days)
        .agg(*annual_measures(F.col("ret"), study, prefix="bench_"))
        .first()
    )
    comparison = (
        members.select("portfolio_id")
        .distinct()
        .join(
            fits.select("portfolio_id", "status", "n_assets").distinct(),
            "portfolio_id",
            "left",
        )
        .join(results, "portfolio_id", "left")
        .fillna({"status": "empty", "n_assets": 0, "n_days": 0})
        .withColumns(
            {
                name: F.lit(value).cast("double")
                for name, value in benchmark.asDict().items()
            }
        )
    )

    path = next_version_path(spark, f"{out_dir}/comparison")
    comparison.write.parquet(path)
    return spark.read.schema(comparison.schema).parquet(path)


def backtest_curves(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute daily and cumulative holdout returns for each solved portfolio and the benchmark."""
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )
    return_vectors = collect_return_vectors(clean_returns(spark, data_dir, study))

    days = trading_days(calendar, study, study.monthly)
    n_training_days = max(len(days) - study.holdout_days, 0)
    benchmark = (
        return_vectors.where(F.col("symbol") == study.benchmark)
        .select(F.posexplode("rets").alias("index", "bench_ret"))
        .select((F.col("index") + 1).alias("day_no"), "bench_ret")
    )
    fits = fit_portfolios(
        members, return_vectors, study, [Trial.holdout(solve_exact_target, study)]
    )

    cumulative_window = (
        Window.partitionBy("portfolio_id")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sum_weighted_returns(fits.where(F.col("status") == "ok"), "portfolio_id")
        .withColumn("day_no", F.col("step") + n_training_days)
        .join(F.broadcast(build_day_index(spark, days, study)), "day_no")
        .join(F.broadcast(benchmark), "day_no", "left")
        .withColumn(
            "wealth", F.product(1 + F.zeroifnull("ret")).over(cumulative_window)
        )
        .withColumn(
            "bench_wealth",
            F.product(1 + F.zeroifnull("bench_ret")).over(cumulative_window),
        )
        .select(
            "portfolio_id",
            "trade_date",
            "ret",
            "bench_ret",
            snap_to_zero(F.col("wealth") - 1).alias("cum_return"),
            snap_to_zero(F.col("bench_wealth") - 1).alias("bench_cum_return"),
        )
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Refit every portfolio at the start of each year on all earlier days, and test it on that year."""
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    calendar = spark.read.schema(schemas.CALENDAR).parquet(
        f"{data_dir}/custom_calendar.parquet"
    )
    if study.start.year == study.end.year:
        raise ValueError(
            "a walk-forward backtest needs a study of at least two calendar years"
        )
    return_vectors = collect_return_vectors(clean_returns(spark, data_dir, study))

    days = trading_days(calendar, study, study.monthly)
    trials = []
    for year in range(study.start.year + 1, study.end.year + 1):
        test_start = bisect_left(days, date(year, 1, 1))
        test_end = bisect_left(days, date(year + 1, 1, 1))
        trials.append(
            Trial(solve_exact_target, slice(test_start), slice(test_start, test_end))
        )
    results = (
        score_trials(fit_portfolios(members, return_vectors, study, trials), study)
        .withColumn("trial", F.col("trial") + study.start.year + 1)
        .withColumnRenamed("trial", "test_year")
    )
    benchmark = (
        return_vectors.where(F.col("symbol") == study.benchmark)
        .select(F.posexplode("rets").alias("index", "ret"))
        .join(
            F.broadcast(build_day_index(spark, days, study)),
            F.col("day_no") == F.col("index") + 1,
        )
        .groupBy(F.year("trade_date").alias("test_year"))
        .agg(
            compound_rate(F.col("ret"), study.periods_per_year).alias(
                "bench_ann_return"
            )
        )
    )
    return results.join(F.broadcast(benchmark), "test_year", "left").select(
        *results.columns, "bench_ann_return"
    )


def strategy_comparison(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Backtest every portfolio under each weighting strategy over the same holdout period.

    Shows the out-of-sample effect of the return target and of short selling against two baselines
    that ignore the estimated means: ``no_target`` needs no benchmark, and ``equal_weight`` needs no
    covariance either. A portfolio with no assets is ``empty`` under every strategy.
    """
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    return_vectors = collect_return_vectors(clean_returns(spark, data_dir, study))

    def solve_global_min_variance(
        means: np.ndarray, covariance: np.ndarray, target: float | None
    ) -> np.ndarray:
        return solve_two_fund_portfolios(means, covariance)[0]

    trials = {
        "exact_target": Trial.holdout(solve_exact_target, study),
        "floor_target": Trial.holdout(solve_floor_target, study),
        "long_only": Trial.holdout(solve_long_only, study),
        "no_target": Trial.holdout(
            solve_global_min_variance, study, needs_target=False
        ),
        "equal_weight": Trial.holdout(None, study, needs_target=False),
    }
    scores = score_trials(
        fit_portfolios(members, return_vectors, study, list(trials.values())), study
    )
    return (
        members.select("portfolio_id")
        .distinct()
        .select(
            "portfolio_id", F.posexplode(F.lit(list(trials))).alias("trial", "strategy")
        )
        .join(scores, ["portfolio_id", "trial"], "left")
        .fillna({"status": "empty", "n_days": 0})
        .drop("trial")
    )


def portfolio_coverage(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Report how much of each portfolio the other jobs cover, and count excluded members by reason.

    Each member is classified as an asset, an outlier, incomplete, or unknown (no price rows).
    ``weight_covered`` is the assets' share of the portfolio's gross exposure.
    """
    members = spark.read.schema(schemas.MEMBERS).parquet(
        f"{data_dir}/portfolio_members.parquet"
    )
    daily_prices, days = load_daily_prices(spark, data_dir, study)

    quoted_symbols = daily_prices.where(F.col("is_first")).select(
        "symbol", F.lit(True).alias("quoted")
    )
    screening_results = (
        align_and_fill(daily_prices, days, study)
        .where(F.col("day_no") == 0)
        .select("symbol", "kept")
    )
    is_asset = F.col("kept")
    exposure = F.col("exposure")
    return (
        members.groupBy("portfolio_id", "symbol")
        .agg(F.abs(F.sum(finite_or_null("held_weight"))).alias("exposure"))
        .join(
            quoted_symbols.join(screening_results, "symbol", "left"), "symbol", "left"
        )
        .groupBy("portfolio_id")
        .agg(
            F.count_if(is_asset).alias("n_assets"),
            F.count_if(~is_asset).alias("n_outliers"),
            F.count_if(F.col("quoted") & is_asset.isNull()).alias("n_incomplete"),
            F.count_if(F.col("quoted").isNull()).alias("n_unknown"),
            F.try_divide(
                F.sum(F.when(is_asset, exposure).otherwise(0)), F.sum(exposure)
            ).alias("weight_covered"),
        )
    )
