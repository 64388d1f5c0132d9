"""Tests for portfolio and co-movement jobs against SQL and NumPy reference implementations."""

import math
from dataclasses import replace
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from closebell import Study
from closebell.functions.partitioning import find_connected_components
from closebell.operators import portfolios
from closebell.operators.cleaning_sql import MONTHLY_RETURNS, SAMPLE_SYMBOLS
from closebell.plans import reports
from closebell.sources.folders import ensure_checkpoint_dir, latest_version_path
from closebell.sources.schemas import CSV_READ_OPTIONS
from tests.support import run_sql, store_returns, write_market_tables


def solve_lagrange_weights(
    covariance: np.ndarray, constraints: list, constraint_values: list
) -> np.ndarray:
    """Solve the full Lagrangian system for minimum-variance weights under equality constraints."""
    rows = np.array(constraints, dtype=float)
    system = np.block([[covariance, rows.T], [rows, np.zeros((len(rows), len(rows)))]])
    return np.linalg.solve(system, [0] * len(covariance) + constraint_values)[
        : len(covariance)
    ]


def exact_weights(means, covariance, target):
    return (
        solve_lagrange_weights(covariance, [np.ones(len(means)), means], [1, target])
        if len(means) > 1
        else None
    )


def floor_weights(means, covariance, target):
    min_var_weights = solve_lagrange_weights(covariance, [np.ones(len(means))], [1])
    return (
        min_var_weights
        if min_var_weights @ means >= target - 1e-15
        else exact_weights(means, covariance, target)
    )


def long_weights(means, covariance, target):
    """Search all asset subsets for the minimum-variance long-only weights."""
    candidates = [
        row
        for row, mean in zip(np.eye(len(means)), means)
        if abs(mean - target) <= 1e-15
    ]
    for size in range(2, len(means) + 1):
        for subset in map(list, combinations(range(len(means)), size)):
            weights, subset_cov = (
                np.zeros(len(means)),
                covariance[np.ix_(subset, subset)],
            )
            if np.ptp(means[subset]) > 0:
                weights[subset] = exact_weights(means[subset], subset_cov, target)
            elif means[subset[0]] == target:
                weights[subset] = solve_lagrange_weights(
                    subset_cov, [np.ones(size)], [1]
                )
            if weights.any() and weights.min() >= -1e-12:
                candidates.append(weights)
    return min(
        candidates, key=lambda weights: weights @ covariance @ weights, default=None
    )


def fit_weights(
    training: pd.DataFrame, assets: list[str], solve=exact_weights
) -> tuple[str, np.ndarray]:
    complete_returns = training[assets].dropna()
    nan_weights = np.full(len(assets), np.nan)
    if len(complete_returns) < 2:
        return "singular", nan_weights
    eigenvalues = np.linalg.eigvalsh(complete_returns.cov())
    if eigenvalues[0] <= 1e-10 * eigenvalues[-1]:
        return "singular", nan_weights
    weights = solve(
        complete_returns.mean().to_numpy(),
        complete_returns.cov().to_numpy(),
        training.BENCH.mean(),
    )
    return ("infeasible", nan_weights) if weights is None else ("ok", weights)


def annualize(returns: np.ndarray) -> list[float]:
    valid_returns = pd.Series(returns).dropna()
    ann_return = (
        (1 + valid_returns).prod() ** (252 / len(valid_returns)) - 1
        if len(valid_returns)
        else np.nan
    )
    ann_sd = valid_returns.std() * math.sqrt(252)
    return [len(valid_returns), ann_return, ann_sd, ann_return / ann_sd]


def assert_close(actual, expected) -> None:
    np.testing.assert_allclose(
        np.array(actual, dtype=float), expected, rtol=1e-7, atol=1e-9
    )


@pytest.mark.parametrize(
    ("job", "solve"),
    [
        (portfolios.min_variance_weights, exact_weights),
        (portfolios.floor_target_weights, floor_weights),
        (portfolios.long_only_weights, long_weights),
    ],
)
def test_weights_match_reference_solution(spark, market, job, solve):
    actual = job(spark, market.folder, market.study).toPandas().sort_values("symbol")
    training = market.returns.iloc[:-253]

    assert len(actual) == sum(map(len, market.portfolios.values()))
    for portfolio_id, rows in actual.groupby("portfolio_id"):
        assets = market.portfolios[portfolio_id]
        status, weights = fit_weights(training, assets, solve)
        assert rows.symbol.tolist() == assets and set(rows.status) == {status}
        assert_close(rows.weight, weights)

        portfolio_returns = training[assets].dropna() @ weights
        if "target_return" in rows:
            assert_close(rows.target_return, training.BENCH.mean())
        if "portfolio_sd" in rows:
            assert_close(rows.portfolio_sd, portfolio_returns.std())
        if "target_binds" in rows:
            is_binding = len(assets) > 1 and math.isclose(
                portfolio_returns.mean(), training.BENCH.mean()
            )
            assert set(rows.target_binds) == {is_binding if status == "ok" else None}


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@for_all(
    strategies.integers(0, 2**32), strategies.integers(1, 7), strategies.booleans()
)
def test_long_only_solver_matches_brute_force(seed, n_assets, with_ties):
    rng = np.random.default_rng(seed)
    factors = rng.normal(size=(n_assets, n_assets + 2)) + rng.normal(size=n_assets + 2)
    covariance = factors @ factors.T * 1e-4
    levels = (
        rng.integers(0, 4, n_assets + 1) if with_ties else rng.normal(size=n_assets + 1)
    )
    *means, target = levels / 1024
    means = np.array(means)

    actual = portfolios.solve_long_only(means, covariance, target)

    expected = long_weights(means, covariance, target)
    assert (actual is None) == (expected is None)
    if actual is not None:
        assert_close(actual, expected)


@pytest.mark.parametrize("own_risk", [1.0, 1e-3])
@pytest.mark.parametrize("with_ties", [False, True])
def test_long_only_weights_are_optimal_for_sixty_assets(own_risk, with_ties):
    for seed in range(25):
        rng = np.random.default_rng(seed)
        factors = np.hstack(
            [1 + rng.normal(size=(60, 3)) / 3, own_risk * rng.normal(size=(60, 80))]
        )
        covariance = factors @ factors.T * 1e-4
        excess = (rng.integers(-2, 3, 60) if with_ties else rng.normal(size=60)) / 1024

        weights = portfolios.solve_long_only(excess, covariance, 0.0)

        # Variance is convex, so the weights are optimal if no vertex of the feasible set gives a descent direction.
        gradient = covariance @ weights
        below = excess < 0
        above = excess > 0
        share = excess[above] / (excess[above] - excess[below, None])
        vertex_costs = np.append(
            share * gradient[below, None] + (1 - share) * gradient[above],
            gradient[excess == 0],
        )
        assert weights.min() >= 0 and [
            weights.sum(),
            weights @ excess,
        ] == pytest.approx([1, 0], abs=1e-8)
        assert vertex_costs.min() >= (1 - 1e-7) * (weights @ gradient)


def test_unconverged_trial_returns_null_weights():
    def failing_solver(means, covariance, target):
        raise ArithmeticError

    trial = portfolios.Trial(failing_solver, slice(None), slice(0))
    status, weights, *_ = portfolios.run_trial(
        trial, np.random.default_rng(0).normal(size=(2, 9)), 2, 0.0
    )
    assert (status, weights) == ("unconverged", [None, None])


def test_min_variance_weights_handles_portfolio_and_asset_skew(spark, tmp_path):
    returns = pd.DataFrame(
        np.random.default_rng(5).normal(0, 0.01, (30, 200))
    ).add_prefix("S")
    returns = returns.rename(columns={"S199": "BENCH"})
    members = [(0, symbol, 0.005) for symbol in returns]
    members += [
        (portfolio_id, f"S{asset}", 0.5)
        for portfolio_id in range(1, 700)
        for asset in (0, 1 + portfolio_id % 150)
    ]
    input_dir = write_market_tables(tmp_path, portfolio_members=members)
    study = replace(store_returns(spark, tmp_path, returns), holdout_days=5)

    actual = portfolios.min_variance_weights(spark, input_dir, study).toPandas()

    assert len(actual) == len(members)
    assert (actual.status == np.where(actual.portfolio_id == 0, "singular", "ok")).all()
    assert_close(
        actual[actual.portfolio_id > 0].groupby("portfolio_id").weight.sum(), 1
    )


def test_efficient_frontier_matches_reference_at_each_point(spark, market):
    actual = portfolios.efficient_frontier(
        spark, market.folder, market.study
    ).toPandas()
    training = market.returns.iloc[:-253]

    statuses = {
        key: fit_weights(training, assets)[0]
        for key, assets in market.portfolios.items()
        if assets
    }
    solvable_ids = [key for key, status in statuses.items() if status == "ok"]
    assert sorted(actual.portfolio_id) == sorted(solvable_ids * 11)
    for point in actual.itertuples():
        complete_returns = training[market.portfolios[point.portfolio_id]].dropna()
        means = complete_returns.mean().to_numpy()
        covariance = complete_returns.cov().to_numpy()
        target = (
            floor_weights(means, covariance, -1) @ means
            + np.ptp(means) * point.point_no / 10
        )
        weights = exact_weights(means, covariance, target)
        expected = [target, (complete_returns @ weights).std(), np.abs(weights).sum()]
        assert_close([point.mean_ret, point.stdev, point.gross_exposure], expected)


def test_backtest_applies_training_weights_to_holdout_period(spark, market, tmp_path):
    comparison = portfolios.portfolio_backtest(
        spark, market.folder, str(tmp_path), market.study
    ).collect()
    curves = (
        portfolios.backtest_curves(spark, market.folder, market.study)
        .orderBy("trade_date")
        .toPandas()
    )
    training = market.returns.iloc[:-253]
    test = market.returns.iloc[-253:]

    assert sorted(row.portfolio_id for row in comparison) == sorted(market.portfolios)
    assert set(curves.portfolio_id) == {
        row.portfolio_id for row in comparison if row.status == "ok"
    }
    for row in comparison:
        assets = market.portfolios[row.portfolio_id]
        status, weights = fit_weights(training, assets) if assets else ("empty", None)
        returns = test[assets].to_numpy() @ weights if assets else np.array([np.nan])
        assert (row.status, row.n_assets) == (status, len(assets))
        assert_close(row[3:], annualize(returns) + annualize(test.BENCH)[1:])
        if status == "ok":
            curve = curves[curves.portfolio_id == row.portfolio_id]
            assert curve.trade_date.tolist() == test.index.tolist()
            assert_close(curve[["ret", "bench_ret"]].T, [returns, test.BENCH])
            assert_close(curve.cum_return, np.nancumprod(1 + returns) - 1)
            assert_close(curve.bench_cum_return, np.nancumprod(1 + test.BENCH) - 1)
    stored_weights = pd.read_parquet(latest_version_path(spark, f"{tmp_path}/weights"))
    assert len(stored_weights) == sum(row.n_assets for row in comparison)


def test_walk_forward_trains_on_prior_years(spark, market):
    actual = portfolios.walk_forward_backtest(
        spark, market.folder, market.study
    ).collect()
    years = pd.to_datetime(market.returns.index).year

    nonempty_ids = [key for key, assets in market.portfolios.items() if assets]
    assert sorted(row[:2] for row in actual) == [
        (key, y) for key in nonempty_ids for y in range(2016, 2021)
    ]
    for row in actual:
        assets, test = (
            market.portfolios[row.portfolio_id],
            market.returns[years == row.test_year],
        )
        status, weights = fit_weights(market.returns[years < row.test_year], assets)
        assert row.status == status
        assert_close(
            row[3:],
            [*annualize(test[assets].to_numpy() @ weights), annualize(test.BENCH)[1]],
        )


def test_monthly_study_trains_and_tests_on_month_end_returns(spark, awkward):
    study = Study(monthly=True, holdout_days=12)
    curves = (
        portfolios.backtest_curves(spark, awkward.folder, study)
        .orderBy("trade_date")
        .toPandas()
    )

    rows = run_sql(MONTHLY_RETURNS, awkward.folder).to_pandas()
    monthly_returns = rows.pivot(
        index="trade_date", columns="symbol", values="ret"
    ).sort_index()
    _, weights = fit_weights(monthly_returns.iloc[:-12], awkward.portfolios[1])
    expected = monthly_returns[awkward.portfolios[1]].iloc[-12:] @ weights
    assert (
        curves[curves.portfolio_id == 1].trade_date.tolist() == expected.index.tolist()
    )
    assert_close(curves[curves.portfolio_id == 1].ret, expected)


def test_all_strategies_are_evaluated_on_same_holdout_period(spark, awkward):
    solvers = {
        "exact_target": exact_weights,
        "floor_target": floor_weights,
        "long_only": long_weights,
        "no_target": lambda means, covariance, target: floor_weights(
            means, covariance, -1
        ),
    }
    actual = portfolios.strategy_comparison(
        spark, awkward.folder, awkward.study
    ).collect()

    assert len(actual) == 5 * len(awkward.portfolios)
    for row in actual:
        assets = awkward.portfolios[row.portfolio_id]
        if not assets:
            assert row[2:] == ("empty", 0, None, None, None)
            continue
        status = "ok"
        weights = np.ones(len(assets)) / len(assets)
        if row.strategy != "equal_weight":
            status, weights = fit_weights(
                awkward.returns.iloc[:-253], assets, solvers[row.strategy]
            )
        assert row.status == status
        assert_close(
            row[3:], annualize(awkward.returns.iloc[-253:][assets].to_numpy() @ weights)
        )


def test_sample_portfolio_backtest_end_to_end(spark, market, tmp_path):
    actual = (
        reports.sample_portfolio_backtest(spark, market.folder, str(tmp_path))
        .orderBy("series")
        .collect()
    )
    assets = sorted(run_sql(SAMPLE_SYMBOLS, market.folder)["symbol"].to_pylist())
    status, weights = fit_weights(market.returns.iloc[:-253], assets)
    test = market.returns.iloc[-253:]

    assert [row[:2] for row in actual] == [("benchmark", "ok"), ("portfolio", status)]
    for row, returns in zip(actual, [test.BENCH, test[assets].to_numpy() @ weights]):
        assert_close([row.n_days, *row[4:]], annualize(returns))
        assert_close(row.cum_return, pd.Series(1 + returns).prod(min_count=1) - 1)
    row_counts = {
        "weights": len(assets),
        "training_figures": len({*assets, "BENCH"}),
        "test_curves": 2 * 253,
    }
    for name, row_count in row_counts.items():
        path = latest_version_path(spark, f"{tmp_path}/{name}_csv")
        assert spark.read.csv(path, **CSV_READ_OPTIONS).count() == row_count


def test_long_chain_forms_single_connected_component(spark):
    ensure_checkpoint_dir(spark)
    symbols = [f"S{i:03d}" for i in np.random.default_rng(6).permutation(120)]
    chains = [symbols[:100], symbols[100:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]

    actual = find_connected_components(
        spark.createDataFrame(edges, "symbol string, root string"), "symbol"
    ).collect()

    expected = [
        (symbol, min(chain))
        for chain in chains
        for symbol in chain
        if symbol != min(chain)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_empty_sample_reports_benchmark_and_portfolio(spark, empty):
    actual = reports.sample_portfolio_backtest(
        spark, empty.folder, study=empty.study
    ).collect()
    assert sorted(row[:3] for row in actual) == [
        ("benchmark", "ok", 0),
        ("portfolio", "empty", 0),
    ]


def brute_force_bounded_weights(
    means, covariance, target, lowest, highest
) -> np.ndarray | None:
    """Find minimum-variance weights by enumerating all active sets (each weight at a bound or free)."""
    constraints = np.array([np.ones(len(means)), means])
    constraint_values = np.array([1.0, target])
    candidates = []
    for active_set in product([lowest, highest, np.nan], repeat=len(means)):
        weights, free = np.nan_to_num(active_set), np.isnan(active_set)
        free_coeffs = constraints[:, free]
        system = np.block(
            [
                [covariance[np.ix_(free, free)], free_coeffs.T],
                [free_coeffs, np.zeros((2, 2))],
            ]
        )
        rhs = np.append(
            -(covariance @ weights)[free], constraint_values - constraints @ weights
        )
        weights[free] = np.linalg.lstsq(system, rhs, rcond=None)[0][:-2]
        within_bounds = (
            lowest - 1e-9 <= weights.min() and weights.max() <= highest + 1e-9
        )
        if within_bounds and np.allclose(
            constraints @ weights, constraint_values, atol=1e-9, rtol=0
        ):
            candidates.append(weights)
    return min(
        candidates, key=lambda weights: weights @ covariance @ weights, default=None
    )


@pytest.mark.parametrize(
    ("lowest", "highest"), [(0, 1), (0, 0.4), (-0.2, 0.6), (0.1, 0.5), (0.25, 0.25)]
)
def test_bounded_solver_matches_brute_force(lowest, highest):
    rng, n_solved = np.random.default_rng(3), 0
    for case in range(150):
        n_assets = 1 + case % 5
        means = (
            rng.integers(-2, 3, n_assets) / 4 if case % 2 else rng.normal(size=n_assets)
        )
        target = [means.mean(), means[0], rng.normal(0, 0.3)][case % 3]
        factors = rng.normal(size=(n_assets, n_assets + 2))
        problem = (means, factors @ factors.T, target, lowest, highest)

        actual = portfolios.solve_within_limits(*problem)
        expected = brute_force_bounded_weights(*problem)

        assert (actual is None) == (expected is None)
        if actual is not None:
            np.testing.assert_allclose(actual, expected, atol=1e-7)
            n_solved += 1
    assert 5 < n_solved < 150


def test_long_only_weights_respects_custom_bounds(spark, awkward):
    actual = portfolios.long_only_weights(
        spark, awkward.folder, awkward.study, -0.1, 0.3
    ).toPandas()

    solved = actual[actual.status == "ok"]
    assert solved.weight.between(
        -0.1, 0.3
    ).all() and solved.weight.max() == pytest.approx(0.3)
    np.testing.assert_allclose(solved.groupby("portfolio_id").weight.sum(), 1)
    assert set(actual.status[actual.portfolio_id == 4]) == {"infeasible"}
