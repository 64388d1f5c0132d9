"""Column expressions for metrics shared across jobs.

Throughout the library an undefined value is null, never NaN, infinity or an error.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.study import Study

# Compounding leaves floating-point errors of about 1e-16 where the exact result is zero.
ZERO_TOLERANCE = 1e-10

# Scales, 28 bits apart, at which ``deterministic_mean`` splits a value into components.
EXACT_SUM_SCALES = [2.0**14, 2.0**-14, 2.0**-42]


def finite_or_null(column_name: str) -> Column:
    """Replace NaN and positive or negative infinity with null. Spark orders NaN above infinity."""
    return F.when(F.abs(column_name) < math.inf, F.col(column_name))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with exactly 0 to remove rounding error."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def round_to_multiple(value: Column, unit: float) -> Column:
    """Round to the nearest multiple of ``unit``, a power of two.

    Values too large to divide safely are already multiples and are returned unchanged.
    """
    return F.when(F.abs(value) < 2**53 * unit, F.rint(value / unit) * unit).otherwise(
        value
    )


def deterministic_mean(value: Column) -> Column:
    """Aggregate to a mean that is bitwise identical regardless of row order and partitioning.

    Each value is split losslessly into integer multiples of a few fixed scales. The component sums fit
    within double precision, so they are exact in any order, including under map-side aggregation. This
    holds for up to 60 million values with magnitudes between 1e-5 and 1e12. Outside those bounds the
    result is as accurate as an ordinary mean.
    """
    rounded = [round_to_multiple(value, scale) for scale in EXACT_SUM_SCALES]
    components = [
        finer - coarser
        for coarser, finer in zip([F.lit(0.0), *rounded], [*rounded, value])
    ]
    highest, high, low, lowest = map(F.sum, components)

    # Divide the high-order components and carry the remainder, so the total is not rounded before the mean.
    n_values = F.nullif(F.count(value), F.lit(0))
    coarse_mean = round_to_multiple((highest + high) / n_values, EXACT_SUM_SCALES[1])
    return (
        coarse_mean
        + ((highest + high - coarse_mean * n_values) + (low + lowest)) / n_values
    )


def day_bucket(date_col: str) -> Column:
    """Return the index of a date's 64-day bucket, counted from the Unix epoch."""
    return F.shiftright(F.unix_date(date_col), 6)


def day_bitmap(date_col: str) -> Column:
    """Aggregate the dates within one ``day_bucket`` into a bitmap with one bit per day."""
    return F.bit_or(
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.unix_date(date_col).bitwiseAND(63)
        )
    )


def compound_rate(returns: Column, periods: int) -> Column:
    """Aggregate non-null returns to their geometric mean, compounded over ``periods`` periods.

    The result is null if cumulative growth is negative, since no rate compounds to that.
    """
    growth = F.product(1 + returns)
    return F.when(
        growth >= 0, F.pow(growth, F.try_divide(F.lit(periods), F.count(returns))) - 1
    )


def annual_measures(returns: Column, study: Study, prefix: str = "") -> list[Column]:
    """Build the ``ann_return``, ``ann_sd`` and ``sharpe`` aggregates over the non-null returns."""
    periods = study.periods_per_year
    ann_return = compound_rate(returns, periods)
    ann_sd = snap_to_zero(F.stddev_samp(returns) * math.sqrt(periods))
    ann_excess = ann_return
    if study.risk_free_rate:
        ann_excess = compound_rate(returns - study.risk_free_rate, periods)
    return [
        ann_return.alias(f"{prefix}ann_return"),
        ann_sd.alias(f"{prefix}ann_sd"),
        F.try_divide(ann_excess, ann_sd).alias(f"{prefix}sharpe"),
    ]


def interpolate_at(sorted_values: Column, position: Column) -> Column:
    """Linearly interpolate a sorted array at a zero-based fractional position."""
    lower = F.get(sorted_values, F.floor(position).cast("int"))
    upper = F.get(sorted_values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))
