"""Shared fixtures for the Spark session and market datasets."""

import math
import os
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from closebell import Study
from closebell.operators.cleaning import filled_returns
from closebell.operators.cleaning_sql import FILLED_RETURNS
from tests.support import (
    DEFAULT_LOADED_AT,
    make_calendar_rows,
    get_test_data_dir,
    make_index_rows,
    get_trading_days,
    make_quote_rows,
    run_sql,
    write_market_tables,
)

EDGE_CASE_SYMBOLS = [
    "",
    " S0",
    "S0 ",
    "s0",
    'A "B", C',
    "A\\",
    "#1",
    "null",
    "two\nlines",
    "é",
    "￮",
    "😀",
]

# On data this small the JVM's optimising compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    repo_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@dataclass
class MarketDataset:
    """A directory of input tables, with cleaned returns lazily materialized on disk and in pandas."""

    spark: SparkSession
    folder: str
    out_dir: str

    @cached_property
    def study(self) -> Study:
        filled_returns(self.spark, self.folder, self.out_dir)
        return Study(stored_returns=f"{self.out_dir}/filled_returns")

    @cached_property
    def returns(self) -> pd.DataFrame:
        """Date-by-symbol matrix of returns, computed from the reference SQL independently of the job."""
        returns_pdf = run_sql(FILLED_RETURNS, self.folder).to_pandas()
        return returns_pdf.pivot(
            index="trade_date", columns="symbol", values="ret"
        ).sort_index()

    @cached_property
    def portfolios(self) -> dict[int, list[str]]:
        members_pdf = pd.read_parquet(f"{self.folder}/portfolio_members.parquet")
        return {
            portfolio_id: sorted(set(lots.symbol) & set(self.returns.columns))
            for portfolio_id, lots in members_pdf.groupby("portfolio_id")
        }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate synthetic market tables with one series for each type of data quality issue."""
    rng = np.random.default_rng(7)
    calendar = make_calendar_rows(
        date(2015, 1, 1), date(2020, 12, 31), (date(2015, 1, 1), date(2018, 5, 31))
    )
    calendar[40] = (*calendar[40][:1], None, None, None, None, None)
    del calendar[75]
    days = [date(2014, 12, 31), *get_trading_days(calendar)]
    non_trading_days = [row[0] for row in calendar if row[5] == 0]
    required_rows = math.ceil(0.99 * (len(days) - 1))
    market_returns = rng.normal(0.0004, 0.01, len(days))

    def sample_noise(stddev: float) -> np.ndarray:
        return rng.normal(0, stddev, len(days))

    def simulate_prices(returns: np.ndarray | None = None, **overrides: object) -> list:
        """Simulate prices for a stock correlated with the market. ``day_9=None`` overrides day 9's price."""
        returns = (
            rng.uniform(0.5, 1.5) * market_returns + sample_noise(0.012)
            if returns is None
            else returns
        )
        prices = (50 * np.cumprod(1 + returns)).round(4).tolist()
        for name, price in overrides.items():
            prices[int(name.removeprefix("day_"))] = price
        return prices

    benchmark_levels = (
        1000 * np.cumprod(1 + market_returns) / (1 + market_returns[0])
    ).tolist()
    series = {f"S{i}": simulate_prices() for i in range(8)} | {
        name: simulate_prices() for name in EDGE_CASE_SYMBOLS
    }
    correlated_returns = market_returns + sample_noise(0.015)
    for name in ("CHAIN3", "CHAIN1", "CHAIN4", "CHAIN0", "CHAIN2"):
        correlated_returns = 0.93 * correlated_returns + sample_noise(0.0065)
        series[name] = simulate_prices(correlated_returns)
    series |= {
        "TWIN": series["S0"],
        "TRACKER": [2000.0, *[2 * level for level in benchmark_levels[1:]]],
        "FLAT": [7.1] * len(days),
        "WAKES_UP": [50.0] * 600 + simulate_prices()[: len(days) - 600],
        "NO_PRICE": [None] * len(days),
        "ONE_RETURN": [None] * (len(days) - 2) + [10.0, 11.0],
        "FEW_RETURNS": [None] * (len(days) - 5) + [10.0, 11.0, 10.5, 10.75, 12.0],
        "DOUBLES": [10.0] * 700 + [20.0] * (len(days) - 700),
        "JUMPS": simulate_prices(day_500=900.0),
        "NEGATIVE_JUMP": [-10.0] * 9 + [-21.0] * (len(days) - 9),
        "ZERO": simulate_prices(day_300=0.0, day_301=...),
        "NEGATIVE": simulate_prices(day_300=-40.0),
        "ENDS_NEGATIVE": simulate_prices()[:-1] + [-20.0],
        "NOT_FINITE": simulate_prices(
            day_5=math.nan, day_50=math.inf, day_90=-math.inf
        ),
        "GAP_OF_3": simulate_prices(day_100=..., day_101=None, day_102=...),
        "GAP_OF_4": simulate_prices(
            day_200=..., day_201=..., day_202=None, day_203=...
        ),
        "TEST_GAP": simulate_prices(
            day_1500=..., day_1501=..., day_1502=..., day_1503=...
        ),
        "STARTS_LATE": simulate_prices(day_0=..., day_1=..., day_2=...),
        "ENDS_EARLY": simulate_prices()[:-3],
        "JUST_COMPLETE": [...] + simulate_prices()[1 : required_rows + 1],
        "NEEDS_ANCHOR": simulate_prices()[:required_rows],
        "THIN": simulate_prices()[:200],
    }

    quotes = [
        row
        for ticker, prices in series.items()
        for row in make_quote_rows(ticker, days, prices)
    ]
    fund_prices = simulate_prices()
    quotes += make_quote_rows("FUND", days, fund_prices) * 20
    quotes += [
        ("FUND", days[7], fund_prices[7] + 0.5, DEFAULT_LOADED_AT),
        ("FUND", days[8], fund_prices[8] - 0.5, DEFAULT_LOADED_AT),
    ]
    quotes += [
        ("S1", days[30], None, DEFAULT_LOADED_AT + timedelta(1)),
        ("S2", non_trading_days[1], 51.0, DEFAULT_LOADED_AT),
    ]
    quotes += [
        ("WEEKENDS", day, price, DEFAULT_LOADED_AT)
        for day in non_trading_days
        for price in (1.0, 1.1, 1.2)
    ]
    quotes += make_quote_rows("SUNDAY_JUMP", days, simulate_prices()) + [
        ("SUNDAY_JUMP", non_trading_days[2], 500.0, DEFAULT_LOADED_AT)
    ]
    quotes += [
        (None, days[3], 1.0, DEFAULT_LOADED_AT),
        (None, None, None, DEFAULT_LOADED_AT),
        ("", None, math.nan, DEFAULT_LOADED_AT),
        ("S3", None, 2.0, DEFAULT_LOADED_AT),
        ("S3", date(2021, 1, 4), 1e-7, datetime(2021, 1, 4, 22)),
        ("S4", date(2015, 3, 17), 1e12, datetime(2015, 3, 16, 22)),
        ("A_TICKER_OF_17_CH", days[3], 0.1 + 0.2, DEFAULT_LOADED_AT),
    ]

    event_time = datetime(2021, 7, 1, 12)
    updates = [
        (5, "JUMPS", days[500], series["JUMPS"][499], False, event_time),
        (5, "JUMPS", days[500], series["JUMPS"][499], False, event_time),
        (9, "JUMPS", days[500], 5000.0, None, event_time - timedelta(1)),
        (1, "S5", days[20], 5000.0, None, event_time),
        (2, "JUST_COMPLETE", days[20], 50.0, False, event_time),
        (3, "JUST_COMPLETE", days[20], 50.0, True, event_time),
        (4, "FUND", days[7], math.nan, False, event_time),
        (6, "NEW", date(2021, 3, 1), 3.0, False, event_time),
        (7, "NEVER_THERE", days[1], None, True, event_time),
        (8, None, days[1], 1.0, False, event_time),
        (10, "S6", None, 1.0, False, event_time),
        (11, "IX_LATE", days[-1], 100.0, False, event_time),
    ]

    # These CSV lines are intentionally malformed.
    csv_lines = [
        "Date,Open,High,Low,Close,Adj Close",
        "2016-03-07,1,2,3,4,5",
        '3/8/2016, "1,000.5" ,-2,null,-,,7',
        "03/09/2016,1,2,3,4,5,",
        '"2016-03-10"," 1 ","",3,4,5,""',
        "3/7/2016,9,9,9,9,9",
        "2016-02-30,1,2,3,4,5",
        "2016-3-11,1,2,3,4,5",
        "3/11/16,1,2,3,4,5",
        "2016-03-11,1e3,2,3,4,5",
        "2016-03-11,1.,2,3,4,5",
        "2016-03-11,NaN,2,3,4,NULL",
        "2016-03-11,\t1,2,3,4,5",
        '2016-03-11,1,2,3,4,"5',
        "2016-03-11,1,2,3,4",
        "2016-03-11,1,2,3,4,5,6,",
        ",1,2,3,4,5",
        "Date,Open,High,Low,Close,Adj Close",
        "<html>" + "<p>Try again, later.</p>" * 2000,
        " , ,,",
        "",
    ]
    symbol_by_file = {4: "IX_A", 2: "IX_A", 3: "IX_A ", 5: None, 6: "AN_INDEX_OF_17_CH"}
    line_rows = [
        (file_id, symbol, line_no, text)
        for file_id, symbol in symbol_by_file.items()
        for line_no, text in enumerate(csv_lines, 1)
    ]

    members = {
        1: [f"S{i}" for i in range(8)],
        2: ["S1", "S1", "S2", "GAP_OF_4", "FUND", None, "UNKNOWN", "JUMPS"],
        3: ["S0", "TWIN", "S1"],
        4: ["S3"],
        5: ["UNKNOWN"],
        6: ["BENCH"],
        7: ["S1", "FLAT"],
        8: ["S1", "NO_PRICE"],
        9: ["BENCH", "S2", "TEST_GAP", "FUND"],
        10: EDGE_CASE_SYMBOLS,
    }
    lots = [
        (portfolio_id, symbol, rng.normal(0.1, 0.2))
        for portfolio_id in members
        for symbol in members[portfolio_id]
    ]
    lots += [
        (1, "FUND", None),
        (2, "S2", math.nan),
        (11, "GAP_OF_4", 0.0),
        (12, "S4", None),
    ]

    return {
        "eod_quotes": [quotes[index] for index in rng.permutation(len(quotes))],
        "quote_updates": updates,
        "eod_indices": make_index_rows("BENCH", days[1:], benchmark_levels[1:])
        + make_index_rows("FUND", days, fund_prices)
        + make_index_rows("IX_LATE", days[900:], simulate_prices())
        + make_index_rows("IX_JUMPS", days, simulate_prices(day_9=700.0)),
        "index_file_lines": line_rows,
        "custom_calendar": calendar,
        "market_holidays": [
            ("A", date(2018, 5, 31), "Month end"),
            ("A", date(2018, 5, 31), "Second name"),
            ("a", date(2014, 12, 31), None),
            ("", date(2018, 6, 2), "Saturday"),
            (" A, B ", None, None),
            (None, date(2018, 6, 1), "Nowhere"),
        ],
        "prior_exclusions": [
            ("S7", "Returned"),
            ("JUMPS", None),
            ("GONE", "Return"),
            ("s0", " Return"),
        ],
        "portfolio_members": lots,
        "corporate_actions": [
            *[(1, "DOUBLES", days[700], 2.0, event_time)] * 2,
            (2, "DOUBLES", days[700], 3.0, event_time - timedelta(1)),
            (3, "JUMPS", days[500], 900 / series["JUMPS"][499], event_time),
            (4, "THIN", non_trading_days[1], 0.5, event_time),
            (5, "THIN", days[-1], 0.5, event_time),
            (6, "S1", days[9], 4.0, event_time),
            (7, "S1", days[9], None, event_time),
            (8, "UNKNOWN", days[9], 2.0, event_time),
            (9, "S2", days[9], math.nan, event_time),
            (10, None, None, 2.0, event_time),
        ],
    }


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> MarketDataset:
    base_dir = tmp_path_factory.mktemp("awkward")
    return MarketDataset(
        spark,
        write_market_tables(base_dir / "in", **make_edge_case_tables()),
        str(base_dir / "out"),
    )


@pytest.fixture(scope="session")
def given(spark, tmp_path_factory) -> MarketDataset:
    return MarketDataset(
        spark, get_test_data_dir("sf0.001"), str(tmp_path_factory.mktemp("given"))
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> MarketDataset:
    base_dir = tmp_path_factory.mktemp("empty")
    return MarketDataset(
        spark, write_market_tables(base_dir / "in"), str(base_dir / "out")
    )


@pytest.fixture(scope="session", params=["given", "awkward"])
def market(request) -> MarketDataset:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def markets(given, awkward, empty) -> list[MarketDataset]:
    return [given, awkward, empty]
