"""Helpers for writing small Parquet market datasets and checking results against reference SQL in DuckDB."""

import os
import shutil
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from io import StringIO
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from closebell import Study
from closebell.operators.cleaning import cleaning_settings
from closebell.plans import warehouse, warehouse_sql
from closebell.sources import schemas
from closebell.sources.folders import next_version_path
from closebell.sources.store import Store

TABLE_SCHEMAS = {
    "eod_quotes": schemas.QUOTES,
    "quote_updates": schemas.QUOTE_UPDATES,
    "eod_indices": schemas.INDICES,
    "index_file_lines": schemas.INDEX_FILE_LINES,
    "custom_calendar": schemas.CALENDAR,
    "market_holidays": schemas.MARKET_HOLIDAYS,
    "prior_exclusions": schemas.PRIOR_EXCLUSIONS,
    "portfolio_members": schemas.MEMBERS,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
}
ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
}
DEFAULT_LOADED_AT = datetime(2021, 6, 1, 22)


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def write_market_tables(
    data_dir: Path, split: bool = False, **rows: list[tuple]
) -> str:
    """Write all input tables to ``data_dir``. Tables not passed in ``rows`` are written empty.

    With ``split``, the quotes table is an empty directory to populate with ``write_quote_file``.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        if split and name == "eod_quotes":
            (data_dir / "eod_quotes.parquet").mkdir()
        else:
            pq.write_table(
                to_arrow_table(rows.pop(name, []), schema), data_dir / f"{name}.parquet"
            )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def write_quote_file(data_dir: str, name: str, quotes: list[tuple]) -> None:
    pq.write_table(
        to_arrow_table(quotes, schemas.QUOTES),
        f"{data_dir}/eod_quotes.parquet/{name}.parquet",
    )


def make_calendar_rows(
    start_date: date, end_date: date, holidays: tuple[date, ...] = ()
) -> list[tuple]:
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    return [
        (
            day,
            day.year,
            day.month,
            day.day,
            f"{day:%a}",
            int(day.weekday() < 5 and day not in holidays),
        )
        for day in days
    ]


def get_trading_days(calendar: list[tuple]) -> list[date]:
    return [row[0] for row in calendar if row[5] == 1]


def make_quote_rows(ticker: str | None, days: list[date], prices: list) -> list[tuple]:
    """Build one quote row per day, skipping days whose price is an ellipsis."""
    return [
        (ticker, day, price, DEFAULT_LOADED_AT)
        for day, price in zip(days, prices)
        if price is not ...
    ]


def make_index_rows(symbol: str, days: list[date], prices: list) -> list[tuple]:
    return [
        (symbol, day, *[price] * 5, 0.0)
        for day, price in zip(days, prices)
        if price is not ...
    ]


def store_returns(
    spark: SparkSession, out_dir: Path, returns: pd.DataFrame, monthly: bool = False
) -> Study:
    """Write a day-by-symbol DataFrame as cleaned returns and return a Study configured to read them."""
    n_days = len(returns)
    day_no = np.tile(np.arange(1, n_days + 1, dtype=np.int32), len(returns.columns))
    columns = {
        "symbol": np.repeat(returns.columns.to_numpy(), n_days),
        "trade_date": np.datetime64("2015-01-01") + day_no,
        "day_no": day_no,
        "days_left": n_days - day_no,
        "ret": pa.array(returns.to_numpy().T.ravel(), from_pandas=True),
    }
    study = Study(monthly=monthly, stored_returns=f"{out_dir}/filled_returns")
    cleaned_df = spark.createDataFrame(pa.table(columns)).withMetadata(
        "ret", cleaning_settings(study)
    )
    cleaned_df.write.parquet(next_version_path(spark, study.stored_returns))
    return study


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_write(write_no: int) -> Iterator[None]:
    """Simulate a crash during a job's n-th write, leaving data files but no _SUCCESS marker."""
    write_counter = count(1)

    def inject_crash(write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, target: str, **options: object) -> None:
            if next(write_counter) != write_no:
                return write(writer, target, **options)
            write(
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
                ),
                target,
                **options,
            )
            raise Stopped(target)

        return wrapper

    patches = {
        name: inject_crash(getattr(DataFrameWriter, name))
        for name in ("parquet", "saveAsTable", "text")
    }
    with mock.patch.multiple(DataFrameWriter, **patches):
        yield


def get_rewritten_partitions(before: Store, after: Store, table: str) -> list[int]:
    """Return the partitions of a table that had a directory added or removed."""
    old_entries, new_entries = (
        set(map(tuple, store.tables.get(table, []))) for store in (before, after)
    )
    return sorted({partition for partition, _ in old_entries ^ new_entries})


@contextmanager
def recorded_plans() -> Iterator[dict[str, str]]:
    """Capture the physical plans of DataFrames written to bucketed tables, keyed by table name."""
    plans, original_write = {}, Store.write_buckets

    def record_plan(
        store: Store, name: str, df: DataFrame, *args: object, **kwargs: object
    ) -> list[str]:
        plans[name] = plans.get(name, "") + get_query_plan(df)
        return original_write(store, name, df, *args, **kwargs)

    with mock.patch.object(Store, "write_buckets", record_plan):
        yield plans


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles to 9 digits."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert left.equals(right), f"values differ in {name}"


def assert_matches_sql(
    run_job: Callable[..., DataFrame], sql: str, markets: list
) -> None:
    """Check a job against its reference SQL on each market, concurrently since small jobs mostly wait."""

    def check_market(market) -> None:
        try:
            assert_same_rows(run_job(market), run_sql(sql, market.folder))
        except AssertionError as error:
            raise AssertionError(
                f"the job differs from its SQL on {market.folder}"
            ) from error

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_market, markets))


def assert_warehouse_matches_rebuild(store: Store, data_dir: str) -> None:
    """Assert that the stored exclusions, prices and returns match a full rebuild from ``data_dir``."""
    assert_same_rows(
        store.read("exclusions", warehouse.EXCLUSIONS_SCHEMA),
        run_sql(warehouse_sql.EXCLUSION_LIST, data_dir),
    )
    assert_same_rows(
        store.read("prices", warehouse.PRICES_SCHEMA),
        run_sql(warehouse_sql.CLEAN_PRICES, data_dir),
    )
    assert_same_rows(
        store.read("returns", warehouse.RETURNS_SCHEMA),
        run_sql(warehouse_sql.CALENDAR_RETURNS, data_dir),
    )


def copy_with_corrections(source_dir: str, target_dir) -> str:
    shutil.copytree(source_dir, target_dir)
    pq.write_table(
        run_sql(warehouse_sql.CORRECTED_QUOTES, source_dir),
        target_dir / "eod_quotes.parquet",
    )
    return str(target_dir)
