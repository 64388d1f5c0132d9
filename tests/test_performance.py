"""Tests for performance, risk and market-wide metrics, and for the models fitted to the time series."""

import math
import re
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from closebell import Study
from closebell.operators import market as market_jobs
from closebell.operators import cleaning, models, performance, performance_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_calendar_rows,
    get_trading_days,
    get_query_plan,
    make_quote_rows,
    store_returns,
    write_market_tables,
)

REFERENCE_SQL = {
    performance.return_stats: performance_sql.RETURN_STATS,
    performance.distribution_stats: performance_sql.DISTRIBUTION_STATS,
    performance.annualized_returns: performance_sql.ANNUALIZED_RETURNS,
    performance.monthly_annualized_returns: performance_sql.MONTHLY_ANNUALIZED_RETURNS,
    performance.cumulative_return: performance_sql.CUMULATIVE_RETURN,
    performance.box_stats: performance_sql.BOX_STATS,
    performance.downside_risk: performance_sql.DOWNSIDE_RISK,
    performance.cumulative_curve: performance_sql.CUMULATIVE_CURVE,
    performance.drawdown_curve: performance_sql.DRAWDOWN_CURVE,
    performance.drawdown_episodes: performance_sql.DRAWDOWN_EPISODES,
    performance.returns_with_benchmark: performance_sql.RETURNS_WITH_BENCHMARK,
    performance.relative_performance: performance_sql.RELATIVE_PERFORMANCE,
    performance.capm_table: performance_sql.CAPM_TABLE,
    performance.rolling_risk: performance_sql.ROLLING_RISK,
    market_jobs.market_cross_section: performance_sql.MARKET_CROSS_SECTION,
    market_jobs.yearly_return_ranking: performance_sql.YEARLY_RETURN_RANKING,
    models.market_model_holdout: performance_sql.MARKET_MODEL_HOLDOUT,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, markets, job):
    assert_matches_sql(
        lambda market: job(spark, market.folder, market.study),
        REFERENCE_SQL[job],
        markets,
    )


def test_raw_tables_and_stored_returns_produce_same_result(spark, awkward):
    from_raw_df = performance.capm_table(spark, awkward.folder)
    assert_same_rows(
        from_raw_df, performance.capm_table(spark, awkward.folder, awkward.study)
    )


def test_cleaning_and_analysis_share_one_scan_and_one_shuffle_by_symbol(
    spark, given, capsys
):
    performance.drawdown_episodes(spark, given.folder).explain()
    plan = capsys.readouterr().out

    # One shuffle deduplicates rows and the other partitions by symbol.
    assert plan.count("Exchange hashpartitioning") == 2
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1
    assert plan.count("FileScan parquet [ticker") == 1


def test_large_input_is_aggregated_by_day_before_shuffle_by_symbol(
    spark, given, monkeypatch
):
    default_df = cleaning.filled_price_panel(spark, given.folder)
    monkeypatch.setattr(cleaning, "MAX_ROWS_PER_TASK", 0)
    preaggregated_df = cleaning.filled_price_panel(spark, given.folder)

    day_shuffle = r"hashpartitioning\(symbol#\d+, trade_date#\d+, \d+\)"
    assert re.search(day_shuffle, get_query_plan(preaggregated_df)) and not re.search(
        day_shuffle, get_query_plan(default_df)
    )
    assert set(preaggregated_df.collect()) == set(default_df.collect())


def test_monthly_metrics_match_hand_calculated_values(spark, tmp_path):
    returns = pd.DataFrame(
        {
            "A": [-0.02, 0.03, 0.01, -0.01, 0.04, -0.03],
            "BENCH": [-0.01, 0.02, 0.01, -0.02, 0.03, -0.01],
        }
    )
    study = store_returns(spark, tmp_path, returns, monthly=True)
    actual = {}
    for job in (
        performance.return_stats,
        performance.distribution_stats,
        performance.annualized_returns,
        performance.cumulative_return,
        performance.capm_table,
        performance.box_stats,
    ):
        actual |= next(
            row.asDict() for row in job(spark, "", study).collect() if row.symbol == "A"
        )

    expected = {
        "q1": -0.0175,
        "q3": 0.025,
        "stdev": 0.02804758,
        "ucl_mean": 0.00333333 + 2.57058184 * 0.02804758 / math.sqrt(6),
        "skewness": 0.16328779,
        "sample_skewness": 0.22359101,
        "sample_excess_kurtosis": -1.86368860,
        "ann_return": 0.03669233,
        "sharpe": 0.37764981,
        "cum_return": 0.01818089,
        "alpha": -0.00103448,
        "beta": 1.31034483,
        "beta_bull": 1.5,
        "beta_bear": -1.5,
        "r_squared": 0.84395091,
        "information_ratio": -0.04692879,
        "treynor_ratio": 0.02800204,
        "lower_hinge": -0.02,
        "upper_hinge": 0.03,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(
        expected, abs=1e-7
    )

    with_risk_free_rate = performance.capm_table(
        spark, "", replace(study, risk_free_rate=0.001)
    ).first()
    assert with_risk_free_rate.alpha == pytest.approx(
        -0.00103448 + 0.001 * 0.31034483, abs=1e-7
    )


@pytest.mark.parametrize(
    ("freedom", "tabulated"),
    [(1, 12.706205), (2, 4.302653), (5, 2.570582), (30, 2.042272), (1000, 1.962339)],
)
def test_t_quantile_matches_published_table(freedom, tabulated):
    assert performance.t_quantile(0.95, freedom) == pytest.approx(tabulated, abs=1e-6)


def test_rolling_risk_is_numerically_stable_for_extreme_and_constant_returns(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    returns = pd.DataFrame(
        rng.normal(0, 0.01, (700, 2)), columns=["A", "BENCH"]
    ).assign(STEADY=0.0003)
    returns.loc[10, "A"] = -1e12
    risk = performance.rolling_risk(
        spark, "", store_returns(spark, tmp_path, returns)
    ).toPandas()

    sd_after_outlier = (
        risk[risk.symbol == "A"].sort_values("trade_date").ann_sd.to_numpy()[11:]
    )
    windows = np.lib.stride_tricks.sliding_window_view(returns.A.to_numpy()[11:], 252)
    np.testing.assert_allclose(
        sd_after_outlier, windows.std(axis=1, ddof=1) * math.sqrt(252), rtol=1e-12
    )
    steady_risk = risk[risk.symbol == "STEADY"]
    assert (
        (steady_risk.ann_sd == 0).all()
        and (steady_risk.beta == 0).all()
        and steady_risk.correlation.isna().all()
    )


def test_daily_median_is_exact_with_many_symbols(spark, empty, tmp_path):
    rng = np.random.default_rng(2)
    returns = pd.DataFrame(rng.normal(0, 0.01, (6, 30_000))).add_prefix("S")
    returns.iloc[1, :10_000] = 0.0
    returns.iloc[2, 0] = np.nan
    returns.iloc[3] = np.repeat([-0.01, 0.03], 15_000)
    returns.iloc[4] = np.sort(returns.iloc[4])
    study = store_returns(spark, tmp_path, returns)

    daily_stats = (
        market_jobs.market_cross_section(spark, empty.folder, study)
        .orderBy("trade_date")
        .toPandas()
    )

    np.testing.assert_array_equal(daily_stats.median_ret, returns.median(axis=1))


def test_volatility_forecast_matches_least_squares_fit_on_prior_years(spark, market):
    months = pd.to_datetime(market.returns.index).to_period("M")
    volatility = market.returns.groupby(months).std()
    samples = pd.concat(
        [volatility.shift(lag).stack() for lag in range(4)], axis=1
    ).dropna()
    is_holdout = samples.index.get_level_values(0).year == 2020
    features = np.column_stack([np.ones(len(samples)), samples[[1, 2, 3]]])
    coefficients = np.linalg.lstsq(
        features[~is_holdout], samples[0][~is_holdout], rcond=None
    )[0]
    expected = (
        samples[is_holdout]
        .assign(forecast=(features[is_holdout] @ coefficients).clip(0))
        .sort_index()
    )

    actual = (
        models.volatility_forecast(spark, market.folder, market.study)
        .orderBy("m", "symbol")
        .toPandas()
    )

    assert actual.symbol.tolist() == expected.index.get_level_values(1).tolist()
    np.testing.assert_allclose(actual.actual_sd, expected[0], atol=1e-12)
    np.testing.assert_allclose(actual.forecast_sd, expected.forecast, atol=1e-8)


def test_clusters_converge_and_outperform_volatility_quintiles(spark, market):
    clusters = models.risk_profile_clusters(
        spark, market.folder, market.study
    ).toPandas()
    clusters = clusters.sort_values(["stdev", "symbol"], ignore_index=True)

    benchmark_returns = market.returns.BENCH
    asset_returns = market.returns.drop(columns="BENCH")[
        benchmark_returns.notna()
    ].dropna(axis=1, thresh=2)
    assert set(clusters.symbol) == set(asset_returns.columns)
    np.testing.assert_allclose(
        clusters.stdev, asset_returns[clusters.symbol].std(), atol=1e-12
    )

    features = clusters[["mean_ret", "stdev", "beta"]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(clusters.cluster_no).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    quintiles = np.array_split(scaled_features.to_numpy(), 5)
    assert centroids.index.tolist() == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == clusters.cluster_no).all()
    assert distances.min(axis=1).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quintiles
    )


def test_three_distinct_profiles_form_three_clusters(spark, tmp_path):
    base_returns = np.random.default_rng(3).normal(0, 0.01, (50, 4)) * [1, 1, 3, 3.1]
    profile_indices = [0, *[1] * 12, 2, 3]
    returns = (
        pd.DataFrame(base_returns[:, profile_indices])
        .add_prefix("S")
        .rename(columns={"S0": "BENCH"})
    )

    clusters = models.risk_profile_clusters(
        spark, "", store_returns(spark, tmp_path, returns)
    ).toPandas()

    assert sorted(clusters.cluster_no.unique()) == [1, 2, 3]
    assert sorted(clusters.cluster_no.value_counts()) == [1, 1, 12]


@pytest.fixture(scope="module")
def simulated_month_ends(tmp_path_factory) -> str:
    """Write 300 month-end price series per process: random walk, random walk with drift and ARIMA(1,1,0)."""
    calendar = make_calendar_rows(date(2015, 1, 1), date(2020, 12, 31))
    month_ends = list(
        {(day.year, day.month): day for day in get_trading_days(calendar)}.values()
    )
    rng = np.random.default_rng(4)
    quotes = make_quote_rows("ONCE", month_ends, [5.0]) + make_quote_rows(
        "FLAT", month_ends, [5.0] * 72
    )
    quotes += make_quote_rows("PATCHY", month_ends, [5.0, ..., 0.0, None, 6.0, -1.0])
    for prefix, drift, ar_coefficient in (
        ("WALK", 0, 0),
        ("DRIFT", 0.04, 0),
        ("CARRY", 0, 0.6),
    ):
        for i in range(300):
            log_returns = rng.normal(drift, 0.05, 72)
            for month in range(1, 72):
                log_returns[month] += ar_coefficient * log_returns[month - 1]
            quotes += make_quote_rows(
                f"{prefix}{i}", month_ends, np.exp(log_returns.cumsum()).tolist()
            )
    return write_market_tables(
        tmp_path_factory.mktemp("months"), eod_quotes=quotes, custom_calendar=calendar
    )


def test_price_forecast_selects_expected_model_for_each_process(
    spark, simulated_month_ends
):
    forecasts = models.monthly_price_forecast(spark, simulated_month_ends).toPandas()

    assert (
        forecasts.groupby("symbol").size() == 12
    ).all() and forecasts.symbol.nunique() == 903
    for prefix, model in (
        ("WALK", "random_walk"),
        ("DRIFT", "drift"),
        ("CARRY", "arima_110"),
    ):
        assert (
            forecasts.model[forecasts.symbol.str.startswith(prefix)] == model
        ).mean() > 0.7
    intervals = forecasts.set_index("symbol")[
        ["lower_95", "lower_80", "forecast", "upper_80", "upper_95"]
    ]
    assert (np.diff(intervals.drop(["ONCE", "FLAT"]), axis=1) > 0).all()
    assert (intervals.loc["FLAT"] == 5).all(axis=None)
    assert (
        intervals.loc["ONCE"].lower_95.isna().all()
        and (intervals.loc["PATCHY"].forecast == 6).all()
    )
    assert (forecasts.forecast_month.min(), forecasts.forecast_month.max()) == (
        date(2021, 1, 31),
        date(2021, 12, 31),
    )
    assert set(forecasts.symbol[forecasts.is_stale]) == {"ONCE", "PATCHY"}


def test_price_forecast_is_robust_to_bad_prices_and_stock_splits(spark, tmp_path):
    calendar = make_calendar_rows(date(2015, 1, 1), date(2020, 12, 31))
    month_ends = list(
        {(day.year, day.month): day for day in get_trading_days(calendar)}.values()
    )
    clean_prices = np.exp(np.random.default_rng(5).normal(0, 0.05, 72).cumsum())
    months = np.arange(72)
    series = {
        "A": clean_prices,
        "B": clean_prices * np.where(months % 20 == 9, 10, 1),
        "C": clean_prices / np.where(months < 30, 5, 1),
    }
    quotes = [
        row
        for ticker, prices in series.items()
        for row in make_quote_rows(ticker, month_ends, prices.tolist())
    ]
    data_dir = write_market_tables(
        tmp_path, eod_quotes=quotes, custom_calendar=calendar
    )

    forecasts = (
        models.monthly_price_forecast(spark, data_dir)
        .orderBy("symbol", "months_ahead")
        .toPandas()
    )

    intervals = (
        forecasts[["lower_95", "forecast", "upper_95"]].to_numpy().reshape(3, -1)
    )
    assert set(forecasts.model) == {"random_walk"}
    np.testing.assert_allclose(intervals[1:], intervals[[0, 0]], rtol=0.03)


@pytest.mark.parametrize(
    "job", [models.volatility_forecast, models.risk_profile_clusters]
)
def test_model_is_reproducible_from_raw_tables_and_stored_returns(spark, awkward, job):
    assert_same_rows(
        job(spark, awkward.folder), job(spark, awkward.folder, awkward.study)
    )


def test_price_forecast_is_accurate_on_holdout_months(spark, simulated_month_ends):
    scores = models.monthly_forecast_accuracy(spark, simulated_month_ends).toPandas()

    assert scores.n_forecasts.sum() == 901 * 12
    assert np.average(scores.coverage_80, weights=scores.n_forecasts) == pytest.approx(
        0.80, abs=0.05
    )
    assert np.average(scores.coverage_95, weights=scores.n_forecasts) == pytest.approx(
        0.95, abs=0.04
    )
    next_month = scores[(scores.months_ahead == 1) & (scores.model != "random_walk")]
    assert (next_month.rmse < 0.95 * next_month.naive_rmse).all()


@pytest.mark.parametrize(
    "job",
    [
        models.volatility_forecast,
        models.risk_profile_clusters,
        models.monthly_price_forecast,
        models.monthly_forecast_accuracy,
    ],
)
def test_model_returns_no_rows_for_empty_input(spark, empty, job):
    assert job(spark, empty.folder, Study()).count() == 0


def test_benchmark_is_cleaned_separately_with_predicate_pushdown(spark, given):
    plan = get_query_plan(performance.returns_with_benchmark(spark, given.folder))
    pushed_filters = re.findall(r"eod_quotes.parquet\]\nPushedFilters: (.*)", plan)
    assert ["Not(EqualTo(ticker,BENCH))" in filters for filters in pushed_filters] == [
        True,
        False,
    ]
    assert "EqualTo(ticker,BENCH)" in pushed_filters[1]
