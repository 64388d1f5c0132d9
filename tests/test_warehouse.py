"""Tests for the warehouse build, screening review, vendor corrections and sample report."""

import re
import shutil
from datetime import date
from itertools import count, product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from closebell import Study
from closebell.functions import partitioning
from closebell.operators import corrections, screening
from closebell.plans import reports, screen_review, warehouse, warehouse_sql
from closebell.sources import schemas, sources_sql
from closebell.sources.folders import latest_version_path
from closebell.sources.store import Store
from tests.support import (
    DEFAULT_LOADED_AT,
    Stopped,
    assert_same_rows,
    assert_warehouse_matches_rebuild,
    make_calendar_rows,
    make_index_rows,
    write_quote_file,
    get_trading_days,
    make_quote_rows,
    recorded_plans,
    run_sql,
    stop_at_write,
    to_arrow_table,
    write_market_tables,
)

WEEK_CALENDAR = make_calendar_rows(date(2015, 1, 5), date(2015, 1, 9))
DAYS = get_trading_days(WEEK_CALENDAR)
WEEK_QUOTES = [
    *make_quote_rows("A", DAYS, [10.0, 11.0, 12.0, 13.0, 14.0]),
    *make_quote_rows("SPIKE", DAYS, [10.0, 50.0, 10.0, 10.0, 10.0]),
    *make_quote_rows("THIN", DAYS, [5.0, 5.0, 5.0, 5.0]),
]


def test_failed_build_recovers_without_missing_or_duplicate_rows(
    spark, awkward, tmp_path
):
    for write_no in (4, 7, 10, 12):
        with pytest.raises(Stopped), stop_at_write(write_no):
            warehouse.warehouse_build(spark, awkward.folder, str(tmp_path))
    warehouse.warehouse_build(spark, awkward.folder, str(tmp_path))

    assert_warehouse_matches_rebuild(Store(spark, str(tmp_path)), awkward.folder)
    for table, sql in {
        "export_daily_prices": warehouse_sql.EXPORT_DAILY_PRICES,
        "export_monthly_prices": warehouse_sql.EXPORT_MONTHLY_PRICES,
        "export_daily_returns": warehouse_sql.EXPORT_DAILY_RETURNS,
    }.items():
        stored_df = spark.read.parquet(
            latest_version_path(spark, f"{tmp_path}/{table}")
        )
        assert_same_rows(stored_df, run_sql(sql, awkward.folder))
    for name in warehouse.SNAPSHOT_SCHEMAS:
        for file in (
            file
            for _, partition_dir in Store(spark, str(tmp_path)).tables[name]
            for file in (tmp_path / partition_dir).glob("*.parquet")
        ):
            keys = pq.read_table(file, columns=["symbol", "trade_date"])
            assert keys.equals(
                keys.sort_by([("symbol", "ascending"), ("trade_date", "ascending")])
            )


def test_prices_shuffle_once_by_symbol_and_returns_avoid_shuffle(
    spark, given, tmp_path
):
    with recorded_plans() as plans:
        warehouse.calendar_returns(spark, given.folder, str(tmp_path))

    assert "rangepartitioning" not in plans["prices"]
    assert len(re.findall(r"hashpartitioning\(symbol#\d+, \d+\)", plans["prices"])) == 1
    assert (
        "SortMergeJoin" in plans["returns"] and "partitioning(" not in plans["returns"]
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("closebell_")
    ]


def test_exclusion_list_writes_no_table_larger_than_its_result(
    spark, given, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    n_exclusions = warehouse.exclusion_list(spark, given.folder, str(tmp_path)).count()
    assert 0 < max(row_counts) <= n_exclusions


def test_symbol_lookup_reads_single_bucket(spark, awkward, tmp_path):
    warehouse.calendar_returns(spark, awkward.folder, str(tmp_path))
    store = Store(spark, str(tmp_path))

    symbol_df = warehouse.read_symbol(store, "prices", "two\nlines")
    assert (
        len({Path(file).parent for file in symbol_df.inputFiles()})
        == 1
        < len(store.tables["prices"])
    )
    assert (
        symbol_df.count()
        == store.read("prices", warehouse.PRICES_SCHEMA)
        .where(F.col("symbol") == "two\nlines")
        .count()
        > 0
    )


def test_failed_refresh_preserves_previous_snapshot(spark, given, awkward, tmp_path):
    warehouse.clean_prices(spark, given.folder, str(tmp_path))
    with pytest.raises(Stopped), stop_at_write(4):
        warehouse.clean_prices(spark, awkward.folder, str(tmp_path))

    assert len(list((tmp_path / "prices").iterdir())) == 2
    stored_df = Store(spark, str(tmp_path)).read("prices", warehouse.PRICES_SCHEMA)
    assert_same_rows(stored_df, run_sql(warehouse_sql.CLEAN_PRICES, given.folder))


def test_pair_prices_spreads_skewed_join_keys_across_partitions(spark, tmp_path):
    rows = [("A", day, float(price)) for day in DAYS[:2] for price in range(1, 2001)]
    rows += [("B", day, 1.0) for day in DAYS]
    calendar_df = spark.createDataFrame(to_arrow_table(WEEK_CALENDAR, schemas.CALENDAR))
    store = Store(spark, str(tmp_path))
    store.notes["n_buckets"] = 4
    store.write_buckets(
        "prices", spark.createDataFrame(to_arrow_table(rows, warehouse.PRICES_SCHEMA))
    )

    with store.bucketed("prices", warehouse.PRICES_SCHEMA) as prices_df:
        pairs_df = screening.pair_prices(prices_df, calendar_df)
        partition_sizes = dict(
            pairs_df.groupBy(F.spark_partition_id()).count().collect()
        )

    assert sum(partition_sizes.values()) == 2000**2 + 4
    assert max(partition_sizes.values()) < 2000**2 / 2


def test_survivorship_bias_excludes_null_load_times_from_prior_years(spark, tmp_path):
    calendar = make_calendar_rows(date(2015, 1, 1), date(2020, 12, 31))
    quotes = [("UNTIMED", day, 1.0, None) for day in DAYS]
    input_dir = write_market_tables(
        tmp_path,
        eod_quotes=quotes,
        eod_indices=make_index_rows("IX", DAYS, [1.0] * 5),
        custom_calendar=calendar,
    )

    actual_df = screen_review.survivorship_bias(spark, input_dir)
    assert {row.symbol for row in actual_df.collect()} == {"IX"}
    assert_same_rows(actual_df, run_sql(warehouse_sql.SURVIVORSHIP_BIAS, input_dir))


def test_market_screen_matches_warehouse_for_each_calendar(
    spark, awkward, empty, tmp_path
):
    actual_df = screen_review.market_calendar_screen(spark, awkward.folder)
    calendars = run_sql(sources_sql.MARKET_CALENDARS, awkward.folder).to_pandas()
    columns = ["symbol", "reason", "return_rows", "max_ret"]

    for i, (market, calendar) in enumerate(
        calendars[calendars.y >= 2015].groupby("market")
    ):
        input_dir = shutil.copytree(awkward.folder, tmp_path / str(i))
        calendar.to_parquet(input_dir / "custom_calendar.parquet")
        market_df = actual_df.where(
            (F.col("market") == market)
            & (F.col("trading_days") == int(calendar.trading.sum()))
        )
        assert_same_rows(
            market_df.select(columns),
            run_sql(warehouse_sql.WAREHOUSE_SUMMARY, str(input_dir)).select(columns),
        )
    assert screen_review.market_calendar_screen(spark, empty.folder).count() == 0


def test_build_respects_custom_period_and_thresholds(spark, tmp_path):
    study = Study(
        date(2022, 3, 1),
        date(2022, 3, 14),
        date(2022, 2, 28),
        min_complete=0.8,
        max_return=0.25,
    )
    calendar = make_calendar_rows(study.start, study.end)
    series = {"A": [8.0] + [10.0] * 7, "B": [8.0] * 7, "C": [8.0] + [10.5] * 9}
    quotes = [
        row
        for symbol, prices in series.items()
        for row in make_quote_rows(symbol, get_trading_days(calendar), prices)
    ]
    input_dir = write_market_tables(
        tmp_path, eod_quotes=quotes, custom_calendar=calendar
    )

    summary = (
        warehouse.warehouse_build(spark, input_dir, study=study)
        .orderBy("symbol")
        .collect()
    )

    assert list(map(tuple, summary)) == [
        ("A", None, 8, 7, 8, 0, 7, 0.25),
        ("B", "More than 20% missing", 0, 0, 0, 0, 0, None),
        ("C", "Return higher than 25%", 0, 0, 0, 0, 0, None),
    ]


@pytest.mark.parametrize("last_listed", [date(2014, 12, 30), date(2014, 12, 31)])
def test_monthly_export_includes_anchor_once_with_calendar_month_ends(
    spark, tmp_path, last_listed
):
    input_dir = write_market_tables(
        tmp_path, custom_calendar=make_calendar_rows(date(2014, 12, 29), last_listed)
    )
    export_df = warehouse.export_monthly_prices(spark, input_dir)
    assert_same_rows(export_df, run_sql(warehouse_sql.EXPORT_MONTHLY_PRICES, input_dir))


def test_build_rejects_invalid_inputs_before_writing(spark, tmp_path):
    day = date(2015, 1, 2)
    duplicate_bar_dir = write_market_tables(
        tmp_path / "bars", eod_indices=make_index_rows("IX", [day, day], [1.0, 2.0])
    )
    duplicate_day_dir = write_market_tables(
        tmp_path / "days", custom_calendar=make_calendar_rows(day, day) * 2
    )
    invalid_schema_dir = write_market_tables(tmp_path / "types")
    pq.write_table(
        to_arrow_table([], "ticker string, trade_date string"),
        f"{invalid_schema_dir}/eod_quotes.parquet",
    )

    for input_dir, message in (
        (duplicate_bar_dir, "eod_indices has null or repeated keys"),
        (duplicate_day_dir, "custom_calendar has null or repeated keys"),
        (
            invalid_schema_dir,
            "trade_date should be date but is string; adj_close should be double but is missing",
        ),
    ):
        with pytest.raises(ValueError, match=message):
            warehouse.warehouse_build(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_live_views_are_replaced_and_match_reference_sql(spark, markets):
    for market in markets:
        actual_df = warehouse.live_price_view(spark, market.folder)
        assert_same_rows(
            actual_df, run_sql(warehouse_sql.LIVE_PRICE_LOOKUP, market.folder)
        )


def test_live_view_reads_new_files_without_refresh(spark, tmp_path):
    day = date(2015, 1, 2)
    for table, schema, rows in (
        ("eod_quotes", schemas.QUOTES, [("A", day, 1.0, DEFAULT_LOADED_AT)]),
        ("eod_indices", schemas.INDICES, []),
        ("prior_exclusions", schemas.PRIOR_EXCLUSIONS, []),
        ("portfolio_members", schemas.MEMBERS, []),
    ):
        (tmp_path / f"{table}.parquet").mkdir()
        pq.write_table(
            to_arrow_table(rows, schema), tmp_path / f"{table}.parquet/first.parquet"
        )
    warehouse.live_price_view(spark, str(tmp_path))
    assert [row.symbol for row in spark.table("live_prices").collect()] == ["A"]

    quote = ("B", day, 2.0, DEFAULT_LOADED_AT)
    exclusion = ("A", None)
    pq.write_table(
        to_arrow_table([quote], schemas.QUOTES), tmp_path / "eod_quotes.parquet/new"
    )
    pq.write_table(
        to_arrow_table([exclusion], schemas.PRIOR_EXCLUSIONS),
        tmp_path / "prior_exclusions.parquet/new",
    )

    assert [row.symbol for row in spark.table("live_prices").collect()] == ["B"]


def test_approx_return_quantiles_are_within_rank_error(spark, market):
    actual = (
        screen_review.approx_return_quantiles(spark, market.folder)
        .orderBy("y", "pct")
        .collect()
    )
    returns = (
        run_sql(warehouse_sql.CALENDAR_RETURNS, market.folder).to_pandas().dropna()
    )
    years = pd.to_datetime(returns.trade_date).dt.year

    assert [row[:2] for row in actual] == list(
        product(range(2015, 2021), (1, 5, 25, 50, 75, 95, 99))
    )
    for row in actual:
        year_returns = returns.ret[years == row.y].to_numpy()
        assert row.n_returns == len(year_returns)
        assert (
            np.sum(year_returns < row.quantile_ret)
            <= (row.pct / 100 + 0.001) * len(year_returns) + 1
        )
        assert (
            np.sum(year_returns <= row.quantile_ret)
            >= (row.pct / 100 - 0.001) * len(year_returns) - 1
        )


def test_upsert_quarantines_records_with_null_keys(spark, awkward, tmp_path):
    corrections.quote_upsert(spark, awkward.folder, str(tmp_path))

    store = Store(spark, str(tmp_path))
    messages = store.read("quarantined_messages", schemas.QUOTE_UPDATES).toPandas()
    quotes = store.read("quarantined_quotes", schemas.QUOTES).toPandas()
    assert sorted(messages.update_id) == [8, 10] and len(quotes) == 4


@pytest.mark.parametrize("name", ["given", "awkward", "empty"])
def test_sample_report_writes_csv_tables(spark, request, tmp_path, name):
    market = request.getfixturevalue(name)
    summary = reports.sample_performance_report(
        spark, market.folder, str(tmp_path), market.study
    ).toArrow()

    assert len(list(tmp_path.glob("*_csv/*/*.csv"))) == 9
    path = latest_version_path(spark, f"{tmp_path}/statistics_csv")
    statistics_df = spark.read.csv(path, **schemas.CSV_READ_OPTIONS)
    assert sorted(row.symbol for row in statistics_df.collect()) == sorted(
        summary["symbol"].to_pylist()
    )
