"""The streaming jobs, fed file by file, stopped in the middle of a batch and resumed."""

import math
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closebell import Study
from closebell.operators.corrections import CURRENT_PRICES_SCHEMA
from closebell.sources import schemas
from closebell.sources.folders import list_committed_versions
from closebell.sources.store import Store
from closebell.streaming import feeds
from tests.support import (
    Stopped,
    make_calendar_rows,
    get_rewritten_partitions,
    stop_at_write,
    to_arrow_table,
    write_market_tables,
)

THURSDAY = date(2021, 1, 28)
FRIDAY = date(2021, 1, 29)
MONDAY = date(2021, 2, 1)
TUESDAY = date(2021, 2, 2)
EARLY = datetime(2021, 2, 2, 22)
LATE = datetime(2021, 3, 1, 9)
CALENDAR = make_calendar_rows(THURSDAY, TUESDAY)

FIRST_FILE = [
    ("A", THURSDAY, 10.0, EARLY),
    ("A", MONDAY, 12.0, LATE),
    ("A", TUESDAY, 9.0, EARLY),
    ("B", MONDAY, 30.0, EARLY),
    (None, MONDAY, 1.0, EARLY),
]
# A repeat, an outdated delivery, and a quote without a usable price.
SECOND_FILE = [
    ("A", TUESDAY, 9.0, EARLY),
    ("A", MONDAY, 15.0, EARLY),
    ("B", TUESDAY, math.nan, EARLY),
]
# Late rows for January, which February's first returns have been waiting for.
THIRD_FILE = [
    ("A", FRIDAY, 16.0, LATE),
    ("B", FRIDAY, 10.0, LATE),
    ("A", None, 1.0, LATE),
]


def run_incrementally(
    job, landing: Path, files: list[list[tuple]], schema: str, last_write: int
) -> list[list[tuple]]:
    """Land the files one at a time and return the job's table after each.

    The last batch is stopped in its last write, so that all its other writes are repeated.
    """
    landing.mkdir()
    tables = []
    for number, rows in enumerate(files):
        pq.write_table(to_arrow_table(rows, schema), landing / f"{number}.parquet")
        if rows is files[-1]:
            with pytest.raises(Exception, match=Stopped.__name__), stop_at_write(
                last_write
            ):
                job()
        tables.append(sorted(map(tuple, job().collect())))
    return tables


def read_log_column(spark, table: str, column: str) -> list:
    return [
        row[column]
        for row in spark.read.parquet(*list_committed_versions(spark, table)).collect()
    ]


def test_ingest_keeps_the_latest_delivery_and_counts_all(spark, tmp_path):
    job = partial(feeds.ingest_quotes, spark, f"{tmp_path}/in", str(tmp_path))
    *_, prices = run_incrementally(
        job, tmp_path / "in", [FIRST_FILE, SECOND_FILE, THIRD_FILE], schemas.QUOTES, 2
    )

    assert prices == [
        ("A", THURSDAY, 10.0, EARLY, 1),
        ("A", FRIDAY, 16.0, LATE, 1),
        ("A", MONDAY, 12.0, LATE, 2),
        ("A", TUESDAY, 9.0, EARLY, 2),
        ("B", FRIDAY, 10.0, LATE, 1),
        ("B", MONDAY, 30.0, EARLY, 1),
        ("B", TUESDAY, None, EARLY, 1),
    ]
    assert sorted(
        read_log_column(spark, f"{tmp_path}/quarantined_quotes", "loaded_at")
    ) == [EARLY, LATE]


def test_a_batch_that_was_published_before_the_stop_is_not_applied_twice(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in").mkdir()
    pq.write_table(
        to_arrow_table(FIRST_FILE, schemas.QUOTES), tmp_path / "in/0.parquet"
    )
    publish = Store.publish

    def publish_and_stop(store: Store) -> None:
        publish(store)
        raise Stopped

    monkeypatch.setattr(Store, "publish", publish_and_stop)
    with pytest.raises(Exception, match=Stopped.__name__):
        feeds.ingest_quotes(spark, f"{tmp_path}/in", str(tmp_path))

    prices = feeds.ingest_quotes(spark, f"{tmp_path}/in", str(tmp_path)).collect()
    assert [row.n_deliveries for row in prices] == [1] * 4


@pytest.mark.parametrize(
    ("day", "price_months", "return_months", "revised"),
    [
        (TUESDAY, [202102], [202102], [1.0]),
        (FRIDAY, [202101], [202101, 202102], [1.0, -0.5]),
    ],
)
def test_one_late_quote_rewrites_only_the_months_of_its_price_and_returns(
    spark, tmp_path, day, price_months, return_months, revised
):
    folder = write_market_tables(tmp_path / "tables", custom_calendar=CALENDAR)
    job = partial(
        feeds.maintain_daily_returns, spark, folder, f"{tmp_path}/in", str(tmp_path)
    )
    market = [
        (f"T{no}", each, 10.0, EARLY)
        for no in range(500)
        for each in (THURSDAY, FRIDAY, MONDAY, TUESDAY)
    ]
    run_incrementally(job, tmp_path / "in", [market], schemas.QUOTES, 2)
    before = Store(spark, str(tmp_path))

    pq.write_table(
        to_arrow_table([("T7", day, 20.0, LATE)], schemas.QUOTES),
        tmp_path / "in/late.parquet",
    )
    returns = sorted(job().collect())

    after = Store(spark, str(tmp_path))
    assert get_rewritten_partitions(before, after, "latest_prices") == price_months
    assert get_rewritten_partitions(before, after, "daily_returns") == return_months
    assert len(returns) == 1500 and [row.ret for row in returns if row.ret] == revised


def test_a_late_price_revises_its_own_and_the_next_return(spark, tmp_path):
    folder = write_market_tables(tmp_path / "tables", custom_calendar=CALENDAR)
    job = partial(
        feeds.maintain_daily_returns, spark, folder, f"{tmp_path}/in", str(tmp_path)
    )
    before, after = run_incrementally(
        job, tmp_path / "in", [FIRST_FILE + SECOND_FILE, THIRD_FILE], schemas.QUOTES, 2
    )

    assert before == [("A", TUESDAY, MONDAY, -0.25), ("B", TUESDAY, MONDAY, None)]
    revised = [
        ("A", FRIDAY, THURSDAY, 16 / 10 - 1),
        ("A", MONDAY, FRIDAY, -0.25),
        ("B", MONDAY, FRIDAY, 2.0),
    ]
    assert after == sorted(before + revised)


def test_the_monitor_alerts_once_per_ticker(spark, tmp_path):
    folder = write_market_tables(tmp_path / "tables", custom_calendar=CALENDAR)
    study = Study(THURSDAY, TUESDAY, date(2021, 1, 27))
    job = partial(
        feeds.monitor_exclusions, spark, folder, f"{tmp_path}/in", str(tmp_path), study
    )
    files = [
        FIRST_FILE + SECOND_FILE,
        THIRD_FILE,
        [("B", THURSDAY, 1.0, LATE), ("A", THURSDAY, 4.0, LATE)],
    ]

    assert run_incrementally(job, tmp_path / "in", files, schemas.QUOTES, 3) == [
        [("A", 5, -0.25, "ok"), ("B", 2, None, "incomplete")],
        [("A", 6, 16 / 10 - 1, "ok"), ("B", 3, 2.0, "incomplete")],
        [("A", 7, 3.0, "outlier"), ("B", 4, 9.0, "outlier")],
    ]
    assert sorted(read_log_column(spark, f"{tmp_path}/alerts", "ticker")) == ["A", "B"]


def test_monthly_statistics_count_a_repeat_once(spark, tmp_path):
    job = partial(feeds.maintain_monthly_stats, spark, f"{tmp_path}/in", str(tmp_path))
    _, stats = run_incrementally(
        job, tmp_path / "in", [FIRST_FILE + THIRD_FILE, SECOND_FILE], schemas.QUOTES, 2
    )

    assert stats == [
        ("A", 2021, 1, 2, 10.0, 13.0, 16.0, pytest.approx(math.sqrt(18))),
        ("A", 2021, 2, 3, 9.0, 12.0, 15.0, pytest.approx(3.0)),
        ("B", 2021, 1, 1, 10.0, 10.0, 10.0, None),
        ("B", 2021, 2, 1, 30.0, 30.0, 30.0, None),
    ]


def test_a_late_row_raises_the_peak_but_not_the_last_price(spark, tmp_path):
    job = partial(feeds.maintain_drawdown_board, spark, f"{tmp_path}/in", str(tmp_path))
    before, after = run_incrementally(
        job, tmp_path / "in", [FIRST_FILE + SECOND_FILE, THIRD_FILE], schemas.QUOTES, 1
    )

    assert before[0] == ("A", TUESDAY, 9.0, MONDAY, 15.0, 9 / 15 - 1)
    assert after == [
        ("A", TUESDAY, 9.0, FRIDAY, 16.0, 9 / 16 - 1),
        ("B", MONDAY, 30.0, MONDAY, 30.0, 0.0),
    ]


def test_an_older_message_never_revives_a_withdrawn_quote(spark, tmp_path):
    folder = write_market_tables(tmp_path / "tables", eod_quotes=FIRST_FILE)
    job = partial(
        feeds.apply_corrections, spark, folder, f"{tmp_path}/in", str(tmp_path)
    )
    new_day = date(2021, 4, 1)
    files = [
        [(1, "A", MONDAY, None, True, LATE), (2, "C", new_day, 5.0, None, EARLY)],
        [(3, None, MONDAY, 1.0, None, LATE)],
        [(9, "A", MONDAY, 13.0, False, EARLY), (4, "C", new_day, None, False, EARLY)],
    ]
    *_, corrected = run_incrementally(
        job, tmp_path / "in", files, schemas.QUOTE_UPDATES, 2
    )

    assert corrected == [
        ("A", MONDAY, 1, True, 12.0, False, None),
        ("C", new_day, 4, False, None, True, None),
    ]
    assert read_log_column(spark, f"{tmp_path}/quarantined_messages", "update_id") == [
        3
    ]
    table = Store(spark, str(tmp_path)).read("current_prices", CURRENT_PRICES_SCHEMA)
    assert sorted(
        row.adj_close for row in table.collect() if row.update_id is None
    ) == [9.0, 10.0, 30.0]

    write_market_tables(tmp_path / "tables", eod_quotes=FIRST_FILE + THIRD_FILE)
    with pytest.raises(ValueError, match="has changed since it was taken in"):
        job()
