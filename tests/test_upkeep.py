"""Tests for warehouse maintenance: parity with a full rebuild, incremental updates and catalog registration."""

from dataclasses import replace
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from closebell.plans import warehouse
from closebell.sources.store import Store
from tests.support import (
    make_calendar_rows,
    write_quote_file,
    get_trading_days,
    make_quote_rows,
    write_market_tables,
)

CALENDAR = make_calendar_rows(date(2015, 1, 5), date(2015, 1, 16))
DAYS = get_trading_days(CALENDAR)
STEADY = [
    row
    for i in range(30)
    for row in make_quote_rows(f"T{i}", DAYS, [10.0 + day for day in range(10)])
]
SPIKE = make_quote_rows("SPIKE", DAYS, [10.0, 50.0, *[10.0] * 8])


def get_bucket_ids(store: Store, *symbols: str) -> list[int]:
    return sorted(
        {
            store.spark.range(1).select(store.bucket_of(F.lit(symbol))).first()[0]
            for symbol in symbols
        }
    )


def test_register_warehouse_does_not_overwrite_unrelated_table(spark, tmp_path):
    input_dir = write_market_tables(
        tmp_path / "in", eod_quotes=SPIKE, custom_calendar=CALENDAR
    )
    warehouse.exclusion_list(spark, input_dir, str(tmp_path / "out"))
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.exclusions")

    with pytest.raises(ValueError, match="does not belong to a warehouse"):
        warehouse.register_warehouse(spark, str(tmp_path / "out"), "taken")
    assert spark.table("taken.exclusions").count() == 3
