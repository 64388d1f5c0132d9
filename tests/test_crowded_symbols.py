"""Tests for data skew: warehouse builds split a symbol with many distinct prices across tasks."""

from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebell.functions import partitioning
from closebell.operators import screening
from closebell.plans import warehouse, warehouse_sql
from closebell.sources import schemas
from closebell.sources.store import Store
from tests.support import (
    assert_same_rows,
    assert_warehouse_matches_rebuild,
    make_calendar_rows,
    get_trading_days,
    make_quote_rows,
    run_sql,
    to_arrow_table,
    write_market_tables,
)

CALENDAR = make_calendar_rows(date(2016, 3, 29), date(2016, 4, 4))
DAYS = get_trading_days(CALENDAR)
N_TICKS = partitioning.SKEWED_SYMBOL_ROWS + 1


def make_tick_rows(ticker: str, day: date, n_prices: int) -> list[tuple]:
    return make_quote_rows(
        ticker, [day] * n_prices, [10 + i / n_prices for i in range(n_prices)]
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write a synthetic market where a day of intraday ticks skews FUND and each SPIKE triples in price."""
    quotes = (
        make_tick_rows("FUND", DAYS[2], N_TICKS)
        + make_quote_rows("FUND", DAYS, [10.0, 10.0, None, 10.0, 10.0]) * 2
    )
    quotes += (
        make_quote_rows("A", DAYS, [1.0] * 5)
        + make_quote_rows("B", DAYS, [2.0] * 5)
        + make_tick_rows(None, DAYS[0], 2)
    )
    quotes += [
        row
        for i in range(200)
        for row in make_quote_rows(f"SPIKE{i}", DAYS, [1.0] * 4 + [3.0])
    ]
    return write_market_tables(
        tmp_path_factory.mktemp("market"),
        eod_quotes=quotes,
        custom_calendar=CALENDAR,
        prior_exclusions=[("B", "Merged")],
        portfolio_members=[(1, "FUND", 1.0)],
    )


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with partitions small enough that FUND spans multiple tasks."""
    monkeypatch.setattr(partitioning, "MAX_SPLIT_BYTES", 2**16)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return new_session


def count_fund_rows_per_file(out_dir: Path, store: Store, snapshot: str) -> list[int]:
    """Count FUND rows per file. One task sorts all rows of a file, so this measures per-task load."""
    files = [
        file
        for _, part_dir in store.tables[snapshot]
        for file in (out_dir / part_dir).glob("*.parquet")
    ]
    return [
        pq.read_table(file, filters=[("symbol", "=", "FUND")]).num_rows
        for file in files
    ]


def test_snapshot_lookup_splits_skewed_symbol_for_screening_and_row_numbering(
    session, folder, tmp_path
):
    with (
        mock.patch.object(
            screening, "total_by_symbol", wraps=screening.total_by_symbol
        ) as total_spy,
        mock.patch.object(
            warehouse, "number_rows", wraps=partitioning.number_rows
        ) as number_rows_spy,
    ):
        lookup_df = warehouse.snapshot_lookup(session, folder, str(tmp_path))
    (colocated_df,) = [
        call.args[0] for call in total_spy.call_args_list if call.kwargs["gathered"]
    ]
    assert colocated_df.filter("symbol = 'FUND'").count() == 0
    assert max(call.args[2] for call in number_rows_spy.call_args_list) == 2 * (
        N_TICKS + 2
    )
    assert_same_rows(lookup_df, run_sql(warehouse_sql.SNAPSHOT_LOOKUP, folder))


def test_single_bad_price_excludes_skewed_symbol(spark, tmp_path):
    quotes = make_tick_rows("SOUND", DAYS[0], N_TICKS) + make_quote_rows(
        "SOUND", DAYS, [5.0, 10.0]
    )
    quotes += make_tick_rows("MISPRINT", DAYS[0], N_TICKS) + make_quote_rows(
        "MISPRINT", DAYS, [4.9, 10.0]
    )
    data_dir = write_market_tables(
        tmp_path, eod_quotes=quotes, custom_calendar=CALENDAR
    )
    assert warehouse.exclusion_list(spark, data_dir).collect() == [
        ("MISPRINT", "Return higher than 100%")
    ]


def test_refresh_audit_rewrites_skewed_bucket_in_multiple_tasks(
    session, folder, tmp_path, monkeypatch
):
    # With two buckets, FUND shares a bucket with some of the outliers.
    monkeypatch.setattr(warehouse, "MAX_BUCKETS", 2)
    audit_df = warehouse.snapshot_refresh_audit(session, folder, str(tmp_path))
    store = Store(session, str(tmp_path))
    for snapshot in warehouse.SNAPSHOT_SCHEMAS:
        row_counts = count_fund_rows_per_file(tmp_path, store, snapshot)
        assert max(row_counts) < sum(row_counts) / 2
    assert_same_rows(audit_df, run_sql(warehouse_sql.SNAPSHOT_REFRESH_AUDIT, folder))
    assert_warehouse_matches_rebuild(store, folder)


def test_warehouse_build_replicates_prices_only_as_needed_for_join(spark, tmp_path):
    quotes = make_tick_rows("FUND", DAYS[2], 5000) + make_quote_rows(
        "FUND", DAYS, [10.0] * 5
    )
    data_dir = write_market_tables(
        tmp_path, eod_quotes=quotes, custom_calendar=CALENDAR
    )
    dataframe_cls = type(spark.range(0))
    shuffle_row_counts = []
    original_repartition = dataframe_cls.repartition

    def record_repartition(df, *args):
        shuffle_row_counts.append(df.count())
        return original_repartition(df, *args)

    with mock.patch.object(dataframe_cls, "repartition", record_repartition):
        summary_df = warehouse.warehouse_build(spark, data_dir)
    assert max(shuffle_row_counts) < 2 * len(quotes)
    assert_same_rows(summary_df, run_sql(warehouse_sql.WAREHOUSE_SUMMARY, data_dir))


def test_skewed_days_preserve_all_price_pairs(spark, tmp_path):
    tick_counts = {
        "BOTH": [300, 600, 1, 0, 300],
        "TURN": [1, 0, 2, 700, 3],
        "FEW": [20, 20, 2, 1, 1],
    }
    quotes = [
        row
        for ticker in tick_counts
        for day, n in zip(DAYS, tick_counts[ticker])
        for row in make_tick_rows(ticker, day, n)
    ]
    quotes += make_quote_rows("BOTH", DAYS, [None, None, 0.0]) + make_tick_rows(
        "TURN", date(2016, 4, 2), 300
    )
    data_dir = write_market_tables(
        tmp_path / "in", eod_quotes=quotes, custom_calendar=CALENDAR
    )
    warehouse.calendar_returns(spark, data_dir, str(tmp_path / "out"))
    assert_warehouse_matches_rebuild(Store(spark, str(tmp_path / "out")), data_dir)


def test_single_new_price_joins_skewed_base_prices_in_multiple_tasks(spark):
    new_df, base_df = (
        spark.createDataFrame(
            to_arrow_table(
                make_tick_rows("FUND", day, n_prices), warehouse.PRICES_SCHEMA
            )
        )
        for day, n_prices in ((DAYS[1], 1), (DAYS[0], 10_000))
    )
    pairs_df = screening.pair_prices(
        new_df,
        spark.createDataFrame(to_arrow_table(CALENDAR, schemas.CALENDAR)),
        base_df,
    )
    partition_sizes = dict(
        pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 5000
