"""Tests for the analyst's cleaning job and raw price profiling."""

import re
from dataclasses import replace
from datetime import date
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebell import Study
from closebell.functions.measures import deterministic_mean
from closebell.operators import (
    cleaning,
    cleaning_sql,
    profiling,
    profiling_sql,
    repairs,
    repairs_sql,
)
from closebell.sources import schemas
from closebell.sources.folders import latest_version_path
from tests.support import (
    DEFAULT_LOADED_AT,
    assert_matches_sql,
    assert_same_rows,
    make_calendar_rows,
    get_trading_days,
    get_query_plan,
    make_quote_rows,
    run_sql,
    to_arrow_table,
    write_market_tables,
)

REFERENCE_SQL = {
    cleaning.filled_returns: cleaning_sql.FILLED_RETURNS,
    cleaning.monthly_returns: cleaning_sql.MONTHLY_RETURNS,
    cleaning.filled_price_panel: cleaning_sql.FILLED_PRICE_PANEL,
    cleaning.max_return_screen: cleaning_sql.MAX_RETURN_SCREEN,
    cleaning.stale_price_runs: cleaning_sql.STALE_PRICE_RUNS,
    cleaning.cleaning_funnel: cleaning_sql.CLEANING_FUNNEL,
    cleaning.sample_symbols: cleaning_sql.SAMPLE_SYMBOLS,
    cleaning.train_test_split: cleaning_sql.TRAIN_TEST_SPLIT,
    repairs.outlier_diagnosis: repairs_sql.OUTLIER_DIAGNOSIS,
    repairs.split_audit: repairs_sql.SPLIT_AUDIT,
    profiling.source_profile: profiling_sql.SOURCE_PROFILE,
    profiling.yearly_coverage: profiling_sql.YEARLY_COVERAGE,
    profiling.ticker_completeness: profiling_sql.TICKER_COMPLETENESS,
    profiling.quote_constraint_check: profiling_sql.QUOTE_CONSTRAINT_CHECK,
    profiling.ticker_variants: profiling_sql.TICKER_VARIANTS,
    profiling.conflicting_prices: profiling_sql.CONFLICTING_PRICES,
    profiling.series_head_tail: profiling_sql.SERIES_HEAD_TAIL,
    profiling.price_gap_runs: profiling_sql.PRICE_GAP_RUNS,
    profiling.daily_feed_health: profiling_sql.DAILY_FEED_HEALTH,
    profiling.monthly_price_stats: profiling_sql.MONTHLY_PRICE_STATS,
    profiling.month_end_prices: profiling_sql.MONTH_END_PRICES,
}

# A study of exactly 100 trading days.
SPRING_STUDY = Study(
    start=date(2021, 1, 4), end=date(2021, 5, 21), anchor=date(2020, 12, 31)
)
CALENDAR = make_calendar_rows(SPRING_STUDY.start, SPRING_STUDY.end)
DAYS = [SPRING_STUDY.anchor, *get_trading_days(CALENDAR)]


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, markets, job):
    assert_matches_sql(
        lambda market: job(spark, market.folder), REFERENCE_SQL[job], markets
    )


def test_forward_fill_skips_gaps_longer_than_max_gap(spark, tmp_path):
    prices = [..., 10.0, ..., None, ..., 11.0, ..., ..., None, ..., 12.0, ...]
    data_dir = write_market_tables(
        tmp_path,
        eod_quotes=make_quote_rows("A", DAYS, prices),
        custom_calendar=CALENDAR,
    )
    study = replace(SPRING_STUDY, end=DAYS[11], min_complete=0.3)

    panel = (
        cleaning.filled_price_panel(spark, data_dir, study)
        .orderBy("trade_date")
        .collect()
    )
    returns = (
        cleaning.clean_returns(spark, data_dir, study).orderBy("trade_date").collect()
    )

    assert [row.adj_close for row in panel] == [
        None,
        10,
        10,
        10,
        10,
        11,
        None,
        None,
        None,
        None,
        12,
        12,
    ]
    assert "".join(row.origin[0] for row in panel) == "mofffommmmof"
    assert [row.ret for row in returns] == pytest.approx(
        [None, 0, 0, 0, 0.1, *[None] * 5, 0]
    )


def test_screening_thresholds_are_inclusive(spark, tmp_path):
    series = {
        "ROWS_99": [...] + [10.0] * 99,
        "ROWS_98": [...] + [10.0] * 98,
        "ROWS_98_AND_ANCHOR": [10.0] * 99,
        "DOUBLES": [10.0] + [20.0] * 100,
        "MORE_THAN_DOUBLES": [10.0] + [20.5] * 100,
        "CRASHES": [10.0] + [0.5] * 100,
    }
    quotes = [
        row
        for ticker, prices in series.items()
        for row in make_quote_rows(ticker, DAYS, prices)
    ]
    data_dir = write_market_tables(
        tmp_path, eod_quotes=quotes, custom_calendar=CALENDAR
    )

    row_counts = (
        cleaning.clean_returns(spark, data_dir, SPRING_STUDY)
        .groupBy("symbol")
        .count()
        .collect()
    )

    assert dict(row_counts) == dict.fromkeys(
        ["ROWS_99", "ROWS_98_AND_ANCHOR", "DOUBLES", "CRASHES"], 100
    )


@pytest.mark.parametrize("n_copies", [1, 20_000])
def test_conflicting_prices_are_deduplicated_and_averaged(spark, tmp_path, n_copies):
    versions = [
        (DAYS[0], 1000.0),
        (DAYS[0], 400.0),
        (DAYS[1], 900.0),
        (DAYS[1], None),
        (DAYS[2], 700.0),
    ]
    quotes = [
        ("BENCH", day, price, DEFAULT_LOADED_AT) for day, price in versions
    ] * n_copies
    quotes.append(("BENCH", DAYS[2], 500.0, DEFAULT_LOADED_AT))
    data_dir = write_market_tables(
        tmp_path, eod_quotes=quotes, custom_calendar=CALENDAR
    )
    study = replace(SPRING_STUDY, end=DAYS[2])

    panel = (
        cleaning.filled_price_panel(spark, data_dir, study)
        .orderBy("trade_date")
        .collect()
    )
    fetched_stage = (
        cleaning.cleaning_funnel(spark, data_dir, study)
        .where(F.col("stage") == "fetched")
        .first()
    )

    assert [row[2:] for row in panel] == [
        (800.0, "observed"),
        (800.0, "filled"),
        (600.0, "observed"),
    ]
    assert fetched_stage[1:] == (7, 1, 1, 3)


def test_returns_are_identical_regardless_of_duplicates_and_row_order(spark, tmp_path):
    unique_rows = [
        ("A", day, price, DEFAULT_LOADED_AT)
        for day in DAYS
        for price in (10.1, 10.2, 10.3)
    ]
    panel_rows = []
    for n_copies, n_files in ((1, 1), (1, 7), (200, 5)):
        shuffled_rows = [
            unique_rows[i % len(unique_rows)]
            for i in np.random.default_rng(n_files).permutation(303 * n_copies)
        ]
        data_dir = tmp_path / f"{n_copies}-{n_files}"
        quotes_df = spark.createDataFrame(to_arrow_table(shuffled_rows, schemas.QUOTES))
        quotes_df.repartition(n_files).write.parquet(f"{data_dir}/eod_quotes.parquet")
        pq.write_table(
            to_arrow_table([], schemas.INDICES), data_dir / "eod_indices.parquet"
        )
        pq.write_table(
            to_arrow_table(CALENDAR, schemas.CALENDAR),
            data_dir / "custom_calendar.parquet",
        )
        panel_df = cleaning.align_and_fill(
            *cleaning.load_daily_prices(spark, str(data_dir), SPRING_STUDY),
            SPRING_STUDY,
        )
        panel_rows += (
            panel_df.where(F.col("day_no") > 0).select("adj_close", "ret").collect()
        )

    assert list(map(tuple, panel_rows)) == [((10.1 + 10.2 + 10.3) / 3, 0.0)] * 300


def test_outlier_diagnosis_classifies_price_jumps(spark, tmp_path):
    cases = [
        ("spike", [100.0], 10.2),
        ("spike", [100.0, ...], 10.0),
        ("spike", [100.0, 101.0], 10.0),
        ("rebound", [0.1], 9.9),
        ("rebound", [1.0, ...], 10.0),
        ("reverse_split", [51.0], 50.0),
        ("unexplained", [25.0], 26.0),
        ("unexplained", [], 45.0),
        ("unexplained", [], 74.3),
    ]
    series = [
        [10.0] * 8 + jump_prices + [final_price] * 10
        for _, jump_prices, final_price in cases
    ]
    quotes = [
        row
        for i, prices in enumerate(series)
        for row in make_quote_rows(str(i), DAYS, prices)
    ]
    data_dir = write_market_tables(
        tmp_path, eod_quotes=quotes, custom_calendar=CALENDAR
    )

    diagnosis_df = repairs.outlier_diagnosis(
        spark, data_dir, replace(SPRING_STUDY, end=DAYS[17])
    ).orderBy("symbol")

    assert [row.cause for row in diagnosis_df.collect()] == [
        cause for cause, *_ in cases
    ]


@pytest.mark.parametrize("max_gap", [0, 1, 5])
def test_forward_fill_matches_pandas_on_random_gaps(spark, tmp_path, max_gap):
    rng = np.random.default_rng(max_gap)
    wide_prices = pd.DataFrame(
        rng.uniform(10, 15, (len(DAYS), 60)), index=DAYS
    ).add_prefix("S")
    wide_prices = wide_prices.mask(
        rng.random(wide_prices.shape) < np.linspace(0, 1, 60)
    )
    quotes = [
        row
        for ticker in wide_prices
        for row in make_quote_rows(ticker, DAYS, wide_prices[ticker].tolist())
    ]
    data_dir = write_market_tables(
        tmp_path, eod_quotes=quotes, custom_calendar=CALENDAR
    )

    gap_lengths = wide_prices.apply(
        lambda prices: prices.isna().groupby(prices.notna().cumsum()).transform("sum")
    )
    filled_prices = wide_prices.where(gap_lengths > max_gap, wide_prices.ffill())
    expected = (filled_prices / filled_prices.shift() - 1).iloc[1:]

    returns = cleaning.clean_returns(
        spark, data_dir, replace(SPRING_STUDY, max_gap=max_gap)
    ).toPandas()
    actual = returns.pivot(index="trade_date", columns="symbol", values="ret")[
        expected.columns
    ]
    np.testing.assert_array_equal(actual, expected)


def test_rerun_replaces_stored_returns(spark, awkward, given, tmp_path):
    study = Study(stored_returns=f"{tmp_path}/filled_returns")
    with pytest.raises(FileNotFoundError):
        cleaning.clean_returns(spark, given.folder, study)

    cleaning.filled_returns(spark, awkward.folder, str(tmp_path), study)
    cleaning.filled_returns(spark, given.folder, str(tmp_path), study)

    stored_df = cleaning.clean_returns(spark, "not read", study).select(
        "symbol", "trade_date", "ret"
    )
    assert_same_rows(stored_df, run_sql(cleaning_sql.FILLED_RETURNS, given.folder))


@pytest.mark.parametrize(
    "setting", [{"monthly": True}, {"max_gap": 2}, {"end": date(2019, 12, 31)}]
)
def test_rejects_stored_returns_with_mismatched_settings(spark, given, setting):
    with pytest.raises(ValueError, match=f"was cleaned with {next(iter(setting))}="):
        cleaning.clean_returns(spark, given.folder, replace(given.study, **setting))


def test_train_test_split_writes_separate_partitions(spark, given, tmp_path):
    cleaning.train_test_split(
        spark, given.folder, str(tmp_path), replace(given.study, holdout_days=20)
    )

    path = latest_version_path(spark, f"{tmp_path}/split_returns")
    train, test = (pd.read_parquet(f"{path}/side={side}") for side in ("train", "test"))
    assert test.trade_date.nunique() == 20
    assert train.trade_date.max() < test.trade_date.min()
    assert len(train) + len(test) == given.returns.size


def test_approx_monthly_coverage_is_within_tolerance_and_ignores_duplicates(
    spark, tmp_path
):
    ticker_counts = {
        date(2020, 1, 6): 3,
        date(2020, 2, 3): 900,
        date(2020, 3, 2): 40_000,
        date(2020, 4, 6): 10,
    }
    quotes = [
        (
            f"T{i}" if i else "",
            day.replace(day=day.day + offset),
            None,
            DEFAULT_LOADED_AT,
        )
        for day, n_tickers in ticker_counts.items()
        for i in range(n_tickers)
        for offset in (0, 1)
    ]
    data_dir = write_market_tables(
        tmp_path / "once",
        eod_quotes=quotes + [(None, date(2020, 5, 4), 1.0, DEFAULT_LOADED_AT)],
    )
    duplicated_df = spark.read.parquet(f"{data_dir}/eod_quotes.parquet").withColumn(
        "n", F.explode(F.lit([1, 2]))
    )
    duplicated_df.repartition(5).write.parquet(f"{tmp_path}/twice/eod_quotes.parquet")

    baseline, with_duplicates = (
        profiling.approx_monthly_coverage(spark, input_dir).orderBy("m").toPandas()
        for input_dir in (data_dir, f"{tmp_path}/twice")
    )

    assert baseline.n_rows.tolist() == [6, 1800, 80_000, 20]
    assert baseline.est_tickers.tolist() == pytest.approx(
        [3, 900, 40_000, 10], rel=0.05
    )
    assert baseline.est_quotes.tolist() == pytest.approx(
        [6, 1800, 80_000, 20], rel=0.05
    )
    assert baseline.est_tickers_to_date.tolist() == pytest.approx(
        [3, 900, 40_000, 40_000], rel=0.05
    )
    pd.testing.assert_frame_equal(
        baseline.drop(columns="n_rows"), with_duplicates.drop(columns="n_rows")
    )


def test_study_rejects_invalid_settings():
    for settings in (
        {"anchor": date(2015, 1, 1)},
        {"holdout_days": 0},
        {"max_gap": -1},
    ):
        with pytest.raises(ValueError):
            Study(**settings)
    assert Study(min_complete=0.07).required_rows(100) == 7


def test_deterministic_mean_is_accurate_and_order_independent(spark):
    rng = np.random.default_rng(1)
    prices_by_day = [np.exp(rng.uniform(-11, 27, 20_000)) * ([1, -1] * 10_000)]
    prices_by_day += [rng.uniform(1, 900, 2 + day % 7).round(2) for day in range(300)]
    prices_by_day += [
        [price] for price in (1e-300, 0.1 + 0.2, -123456.789, 1.7e308, 0.0)
    ]
    day_numbers = np.repeat(
        np.arange(len(prices_by_day)), list(map(len, prices_by_day))
    )
    df = spark.createDataFrame(
        pa.table({"day": day_numbers, "price": np.concatenate(prices_by_day)})
    )

    baseline, *other_runs = (
        [
            mean
            for _, mean in sorted(
                df.repartition(n)
                .groupBy("day")
                .agg(deterministic_mean(df.price))
                .collect()
            )
        ]
        for n in (1, 3, 16)
    )

    expected = [
        float(sum(map(Fraction, prices)) / len(prices)) for prices in prices_by_day
    ]
    assert other_runs == [baseline, baseline] and baseline[1:] == expected[1:]
    assert baseline[0] == pytest.approx(expected[0], rel=4e-16)


def test_conflicting_prices_are_aggregated_before_shuffle_by_symbol(spark, tmp_path):
    # One symbol exceeds MAX_ROWS_PER_TASK on a single day, with prices from 1 to 1,000.
    day = date(2015, 1, 2)
    n_rows = cleaning.MAX_ROWS_PER_TASK + 1
    data_dir = write_market_tables(
        tmp_path, split=True, custom_calendar=make_calendar_rows(day, day)
    )
    spark.range(n_rows).select(
        F.lit("FUND").alias("ticker"),
        F.lit(day).alias("trade_date"),
        (F.col("id") % 1000 + 1.0).alias("adj_close"),
    ).write.mode("append").parquet(f"{data_dir}/eod_quotes.parquet")

    daily_df, _ = cleaning.load_daily_prices(spark, data_dir, Study())
    assert daily_df.where("symbol = 'FUND'").select("n_rows", "price").collect() == [
        (1000, 500.5)
    ]
    plan = get_query_plan(daily_df)
    day_shuffle, symbol_shuffle = (
        re.search(rf"hashpartitioning\(symbol#\d+, {key}\d+\)", plan)
        for key in (r"trade_date#\d+, ", "")
    )
    assert plan.index("partial_sum") < day_shuffle.start() < symbol_shuffle.start()
