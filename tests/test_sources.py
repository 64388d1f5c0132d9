"""Tests for calendars, index files, CSV files, the database extract and versioned directories."""

import csv
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from closebell import Study
from closebell.sources import calendars, index_files, schemas
from closebell.sources.folders import (
    list_committed_versions,
    latest_version_path,
    next_version_path,
    new_scratch_path,
)
from closebell.sources.store import Store
from tests.support import (
    assert_same_rows,
    get_rewritten_partitions,
    to_arrow_table,
    write_market_tables,
)

CALENDAR_CSV = """cal_date,y,m,d,dow,trading
2021-05-28,2021,5,28,Fri,1
2021-05-29,2021,5,29,Sat,0
2021-05-30,,,,,
2021-05-31,2021,5,31,Mon,0
2021-06-01,2021,6,1,Tue,1
"""
LONG_WEEKEND_STUDY = Study(
    start=date(2021, 5, 28), end=date(2021, 6, 1), anchor=date(2021, 5, 27)
)


def test_load_calendar_adds_anchor_and_derived_dates_idempotently(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(CALENDAR_CSV)
    thursday = date(2021, 5, 27)
    friday = date(2021, 5, 28)
    end_of_may = date(2021, 5, 31)

    for _ in range(2):
        calendar_df = calendars.load_calendar(
            spark, f"{tmp_path}/sheet.csv", str(tmp_path), LONG_WEEKEND_STUDY
        )
        assert sorted(map(tuple, calendar_df.collect())) == [
            (thursday, 2021, 5, 27, "Thu", 1, 0, None, end_of_may),
            (friday, 2021, 5, 28, "Fri", 1, 1, thursday, end_of_may),
            (date(2021, 5, 29), 2021, 5, 29, "Sat", 0, 0, friday, end_of_may),
            (date(2021, 5, 30), None, None, None, None, None, 0, friday, end_of_may),
            (end_of_may, 2021, 5, 31, "Mon", 0, 0, friday, end_of_may),
            (date(2021, 6, 1), 2021, 6, 1, "Tue", 1, 1, friday, date(2021, 6, 30)),
        ]


def test_load_calendar_preserves_existing_anchor_row(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(CALENDAR_CSV + "2021-05-27,2021,5,27,Thu,0\n")
    calendar_df = calendars.load_calendar(
        spark, f"{tmp_path}/sheet.csv", study=LONG_WEEKEND_STUDY
    )
    assert [row.trading for row in calendar_df.orderBy("cal_date").collect()] == [
        0,
        1,
        0,
        None,
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("line", "error"),
    [
        ("2021-05-28,,,,,0", ValueError),
        (",2021,6,2,Wed,1", ValueError),
        ("2021-06-02,x,6,2,Wed,1", Py4JJavaError),
    ],
)
def test_load_calendar_rejects_invalid_csv_without_committing(
    spark, tmp_path, line, error
):
    (tmp_path / "sheet.csv").write_text(f"{CALENDAR_CSV}{line}\n")
    with pytest.raises(error):
        calendars.load_calendar(
            spark, f"{tmp_path}/sheet.csv", str(tmp_path), LONG_WEEKEND_STUDY
        )
    assert latest_version_path(spark, f"{tmp_path}/calendar") is None


def test_reloading_index_files_inserts_only_new_bars(spark, tmp_path):
    initial_lines = [
        (7, "IX", 1, "Date"),
        (7, "IX", 2, "2016-03-07,1,1,1,1,1"),
        (7, "IX", 3, "2016-03-32,1,1,1,1,1"),
    ]
    new_lines = [
        (3, "IX", 2, "3/7/2016,2,2,2,2,2,2"),
        (3, "IX", 3, '3/8/2016,2,2,2,2,"2,000",'),
    ]
    index_files.load_index_files(
        spark,
        write_market_tables(tmp_path / "a", index_file_lines=initial_lines),
        str(tmp_path),
    )

    combined_dir = write_market_tables(
        tmp_path / "b", index_file_lines=initial_lines + new_lines
    )
    bars = (
        index_files.load_index_files(spark, combined_dir, str(tmp_path))
        .orderBy("trade_date")
        .collect()
    )

    assert [(bar.trade_date.day, bar.adj_close, bar.volume) for bar in bars] == [
        (7, 1, 0),
        (8, 2000, None),
    ]
    quarantined = (
        Store(spark, str(tmp_path))
        .read("quarantined_lines", index_files.QUARANTINED_LINES_SCHEMA)
        .toPandas()
    )
    reasons = sorted(zip(quarantined.file_id, quarantined.line_no, quarantined.reason))
    assert reasons == [(3, 2, "duplicate"), (7, 3, "bad_date")]


def test_csv_round_trip_preserves_symbols(spark, tmp_path):
    symbols = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#",
        "symbol",
        "\ta",
    ]
    df = spark.createDataFrame(
        [(symbol, 1) for symbol in symbols], "symbol string, n int"
    )
    df.write.csv(f"{tmp_path}/csv", **schemas.CSV_WRITE_OPTIONS)
    assert_same_rows(
        spark.read.csv(f"{tmp_path}/csv", df.schema, **schemas.CSV_READ_OPTIONS), df
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    # The session is mocked and its checkpoint directory is a dummy path.
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "prices")

    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert new_scratch_path(mock_spark, "prices").startswith("hdfs:///shared/prices-")
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_uncommitted_versions_are_ignored(spark, tmp_path):
    table_path = str(tmp_path)
    assert latest_version_path(spark, f"{table_path}/absent") is None

    paths = []
    for version, is_committed in [
        (None, True),
        (None, False),
        (2, True),
        (None, False),
    ]:
        paths.append(next_version_path(spark, table_path, version))
        (tmp_path / paths[-1]).mkdir()
        if is_committed:
            (tmp_path / paths[-1] / "_SUCCESS").touch()

    first, _, second, _ = paths
    assert latest_version_path(spark, table_path) == second
    assert list_committed_versions(spark, table_path) == [first, second]


def test_partition_overwrites_and_appends_are_visible_only_after_publish(
    spark, tmp_path
):
    schema = "trade_date date, value bigint"
    january = date(2020, 1, 5)
    february = date(2020, 2, 5)

    def write_rows(
        store: Store, rows: list[tuple], overwrite_months: list[int] | None
    ) -> None:
        store.write_months(
            "table",
            spark.createDataFrame(to_arrow_table(rows, schema)),
            overwrite_months,
        )

    def read_published_values() -> list[int]:
        return sorted(
            row.value
            for row in Store(spark, str(tmp_path)).read("table", schema).collect()
        )

    store = Store(spark, str(tmp_path))
    stale_store = Store(spark, str(tmp_path))
    write_rows(store, [(january, 1), (february, 2), (None, 3)], None)
    store.publish()
    before = Store(spark, str(tmp_path))
    write_rows(store, [(january, 4)], [202001, 0])
    write_rows(store, [(january, 5)], [])
    assert read_published_values() == [1, 2, 3]

    store.publish()
    assert read_published_values() == [2, 4, 5]
    assert get_rewritten_partitions(before, store, "table") == [0, 202001]
    assert store.read("table", schema, [202002]).count() == 1
    with pytest.raises(FileExistsError):
        stale_store.publish()


# These records are intentionally malformed.
MALFORMED_RECORDS = {
    '" A, ""b"" ",2016-03-07,0.30000000000000004': (
        "loaded",
        ' A, "b" ',
        date(2016, 3, 7),
        0.1 + 0.2,
    ),
    " é ,3/8/2016,-1.0E-7": ("loaded", " é ", date(2016, 3, 8), -1e-7),
    "#1,2016-03-09,": ("loaded", "#1", date(2016, 3, 9), None),
    ",,": ("empty",),
    '"",,,,': ("empty",),
    "A,2016-03-07": ("malformed",),
    "A,2016-03-07,1,": ("malformed",),
    '"unclosed,2016-03-07,1': ("malformed",),
    "A,2016-02-30,1": ("malformed",),
    ",2016-03-07,#VALUE!": ("malformed",),
    "A,2016-03-07,NaN": ("malformed",),
    "A,2016-03-07,1e999": ("malformed",),
    "symbol,trade_date,adj_close": ("malformed",),
    ",2016-03-07,1": ("keyless",),
    " A,,1": ("keyless",),
}


def test_read_downloads_preserves_line_numbers_across_partitions(spark, tmp_path):
    (tmp_path / "files/2016 a+b").mkdir(parents=True)
    (tmp_path / "files/2016 a+b/long.csv").write_text(
        "\n".join(f"line {line_no}" for line_no in range(1, 3001))
    )
    (tmp_path / "files/short.csv").write_text("line 1\r\n\r\nline 3\r\n", newline="")
    manifest = 'file,file_id,symbol\n2016 a+b/long.csv,7," IX,A"\n'
    (tmp_path / "manifest.csv").write_text(manifest)
    with pytest.raises(ValueError, match="no file_id for short.csv"):
        index_files.read_downloads(spark, str(tmp_path))

    (tmp_path / "manifest.csv").write_text(manifest + "short.csv,8,\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        lines = (
            index_files.read_downloads(spark, str(tmp_path))
            .orderBy("file_id", "line_no")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    expected = [(7, " IX,A", line_no, f"line {line_no}") for line_no in range(1, 3001)]
    assert list(map(tuple, lines)) == expected + [
        (8, None, 1, "line 1"),
        (8, None, 2, ""),
        (8, None, 3, "line 3"),
    ]
