"""Trading calendars: load the home market's calendar from CSV, or build calendars from holidays.

A calendar has one row per day regardless of quote volume, so jobs can safely sort it in an
unpartitioned window, broadcast it, or collect its trading days to the driver.
"""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.sources import schemas
from closebell.sources.folders import next_version_path, new_scratch_path
from closebell.study import Study

LINKED_CALENDAR_SCHEMA = f"{schemas.CALENDAR}, eom smallint, prev_trading_day date"


def trading_days(
    calendar_df: DataFrame, study: Study, month_ends_only: bool = False
) -> list[date]:
    """Return the study period's sorted trading days, optionally only the last of each month."""
    in_period_df = calendar_df.filter(
        (F.col("trading") == 1) & F.col("cal_date").between(study.start, study.end)
    )
    days = sorted(row.cal_date for row in in_period_df.select("cal_date").collect())
    if month_ends_only:
        return list({(day.year, day.month): day for day in days}.values())
    return days


def build_day_index(spark: SparkSession, days: list[date], study: Study) -> DataFrame:
    """Map ``trade_date`` to ``day_no``, numbering the anchor date 0 and the given days from 1."""
    day_numbers = pa.array(range(len(days) + 1), pa.int32())
    return spark.createDataFrame(
        pa.table({"trade_date": [study.anchor, *days], "day_no": day_numbers})
    )


def add_trading_day_columns(calendar_df: DataFrame, *market_cols: str) -> DataFrame:
    """Compute ``eom`` and ``prev_trading_day``, partitioned by ``market_cols``.

    ``eom`` is 1 on each month's last trading day present in the calendar. ``prev_trading_day``
    is the latest trading day strictly before a date, and is also populated on non-trading days.
    """
    trading_day = F.when(F.col("trading") == 1, F.col("cal_date"))
    preceding_days_window = (
        Window.partitionBy(*market_cols)
        .orderBy("cal_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    month_end = F.max(trading_day).over(
        Window.partitionBy(*market_cols, F.last_day("cal_date"))
    )
    return calendar_df.withColumn(
        "prev_trading_day", F.max(trading_day).over(preceding_days_window)
    ).select(
        *market_cols,
        "cal_date",
        "y",
        "m",
        "d",
        "dow",
        "trading",
        F.col("cal_date").eqNullSafe(month_end).cast("smallint").alias("eom"),
        "prev_trading_day",
    )


def complete_calendar(calendar_df: DataFrame, study: Study) -> DataFrame:
    """Insert the anchor date as a trading day if missing, then compute ``eom`` and ``prev_trading_day``."""
    anchor_date = F.lit(study.anchor)
    anchor_df = calendar_df.sparkSession.range(1, numPartitions=1).select(
        anchor_date.alias("cal_date"),
        F.year(anchor_date).alias("y"),
        F.month(anchor_date).alias("m"),
        F.dayofmonth(anchor_date).alias("d"),
        F.date_format(anchor_date, "EEE").alias("dow"),
        F.lit(1).cast("smallint").alias("trading"),
    )
    missing_anchor_df = anchor_df.join(calendar_df, "cal_date", "left_anti")
    return add_trading_day_columns(
        calendar_df.unionByName(missing_anchor_df, allowMissingColumns=True)
    )


def load_calendar(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Load a calendar CSV into the ``calendar`` table and return the stored rows.

    The CSV must match ``schemas.CALENDAR``. The job adds the anchor date, month-end flags and
    previous trading days. Malformed input or a duplicate date fails the job before the stored
    calendar changes. The load is idempotent.
    """
    out_dir = out_dir or new_scratch_path(spark, "calendar")
    raw_df = spark.read.csv(
        csv_path,
        schemas.CALENDAR,
        mode="FAILFAST",
        enforceSchema=False,
        **schemas.CSV_READ_OPTIONS,
    )
    schemas.require_unique_key(raw_df, ["cal_date"], "the calendar")
    imported_path = next_version_path(spark, f"{out_dir}/imported_calendar")
    raw_df.write.parquet(imported_path)

    # Reading Parquet with a wider schema adds the two new columns as nulls.
    widened_df = spark.read.schema(LINKED_CALENDAR_SCHEMA).parquet(imported_path)
    calendar_path = next_version_path(spark, f"{out_dir}/calendar")
    complete_calendar(widened_df, study).write.parquet(calendar_path)

    stored_df = spark.read.schema(LINKED_CALENDAR_SCHEMA).parquet(calendar_path)
    return stored_df.withColumn("last_day_of_month", F.last_day("cal_date"))


def build_market_calendars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Build each market's calendar from its holidays and write the result as CSV.

    A market trades Monday to Friday, except on its listed holidays. Weekend holidays are not
    shifted to a weekday. Each calendar runs from the anchor date to the end of the study.
    """
    out_dir = out_dir or new_scratch_path(spark, "market-calendars")
    holidays_df = spark.read.schema(schemas.MARKET_HOLIDAYS).parquet(
        f"{data_dir}/market_holidays.parquet"
    )

    holiday = F.col("holiday_date")
    markets_df = (
        holidays_df.filter(F.col("market").isNotNull())
        .groupBy("market")
        .agg(
            F.collect_set(
                F.when(holiday.between(study.anchor, study.end), holiday)
            ).alias("closed")
        )
    )
    cal_date = F.col("cal_date")
    is_trading_day = (F.weekday(cal_date) < 5) & ~F.array_contains("closed", cal_date)
    calendar_df = markets_df.withColumn(
        "cal_date", F.explode(F.sequence(F.lit(study.anchor), F.lit(study.end)))
    ).select(
        "market",
        "cal_date",
        F.year(cal_date).alias("y"),
        F.month(cal_date).alias("m"),
        F.dayofmonth(cal_date).alias("d"),
        F.date_format(cal_date, "EEE").alias("dow"),
        is_trading_day.cast("smallint").alias("trading"),
    )

    path = next_version_path(spark, f"{out_dir}/market_calendars_csv")
    add_trading_day_columns(calendar_df, "market").write.csv(
        path, **schemas.CSV_WRITE_OPTIONS
    )
    return spark.read.csv(
        path, f"market string, {LINKED_CALENDAR_SCHEMA}", **schemas.CSV_READ_OPTIONS
    )
