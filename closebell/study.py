"""Study configuration: date range, benchmark, cleaning thresholds and sampling."""

import math
from dataclasses import dataclass
from datetime import date
from fractions import Fraction


@dataclass(frozen=True)
class Study:
    """Configuration that must be the same for all jobs in a study.

    Attributes:
        start, end: The study period, inclusive.
        anchor: The last trading day before the period. Its price is the base of the first return.
        benchmark: The symbol that assets and portfolios are measured against.
        benchmark_base: The benchmark's level on the anchor date, or None to read it from the tables.
        min_complete: The minimum ratio of rows to trading days required for a series.
        max_gap: The maximum number of consecutive missing days to forward-fill.
        max_return: The outlier threshold. A single return above it excludes the whole series.
        monthly: Analyse month-end returns instead of daily ones.
        risk_free_rate: The risk-free return per period, used by Sharpe ratios and the CAPM.
        holdout_days: The number of most recent dates held out from all model fitting.
        seed, sample_size: The seed and size of the reproducible sample of series used in reports.
        stored_returns: A table written by ``filled_returns`` for the same study. If set, analysis
            jobs read it instead of cleaning the raw prices again.
    """

    start: date = date(2015, 1, 1)
    end: date = date(2020, 12, 31)
    anchor: date = date(2014, 12, 31)
    benchmark: str = "BENCH"
    benchmark_base: float | None = 1000.0
    min_complete: float = 0.99
    max_gap: int = 3
    max_return: float = 1.0
    monthly: bool = False
    risk_free_rate: float = 0.0
    holdout_days: int = 253
    seed: int = 100
    sample_size: int = 12
    stored_returns: str | None = None

    def __post_init__(self) -> None:
        if not self.anchor < self.start <= self.end:
            raise ValueError("a study needs anchor < start <= end")
        if self.holdout_days < 1:
            raise ValueError("holdout_days must be at least 1")
        for name in ("min_complete", "max_gap", "max_return", "sample_size"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    @property
    def periods_per_year(self) -> int:
        return 12 if self.monthly else 252

    def required_rows(self, n_days: int) -> int:
        """Return the minimum row count of a complete series. Uses exact arithmetic so exactly 99% passes."""
        return math.ceil(Fraction(str(self.min_complete)) * n_days)
