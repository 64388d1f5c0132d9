"""Completeness and outlier screens for the warehouse, and the price join that computes returns.

A symbol is excluded if it has too few quotes or an implausibly high return. Returns are computed against
the calendar's previous trading day; gaps are never filled, and all conflicting prices are retained.

Every rule is evaluated per symbol, so none requires a shuffle when the input is bucketed by symbol.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.partitioning import broadcast_if_small, estimate_num_tasks
from closebell.operators.cleaning import union_prices
from closebell.sources.calendars import add_trading_day_columns, trading_days
from closebell.sources.folders import materialize_to_scratch
from closebell.study import Study

# Templates for the reasons stored in the exclusion list, formatted with the threshold in percent.
INCOMPLETE_REASON = "More than {:g}% missing"
OUTLIER_REASON = "Return higher than {:g}%"

# Target number of prices per salt for one symbol and day. Affects only the query plan, not the results.
PRICES_PER_SALT = 256


def build_counted_rows(
    quotes: DataFrame, indices: DataFrame, study: Study
) -> DataFrame:
    """Return the study period's price rows with ``n_copies`` set to 1 for quotes and 0 for index bars."""
    period = (study.start, study.end)
    stock_prices = union_prices(quotes, indices.limit(0), period).withColumn(
        "n_copies", F.lit(1).cast("long")
    )
    index_prices = union_prices(quotes.limit(0), indices, period).withColumn(
        "n_copies", F.lit(0).cast("long")
    )
    return stock_prices.unionByName(index_prices)


def linked_days(calendar: DataFrame) -> DataFrame:
    """Return ``trade_date``, ``trading`` and ``prev_date`` per day, reusing ``prev_trading_day`` if present."""
    enriched_calendar = (
        calendar
        if "prev_trading_day" in calendar.columns
        else add_trading_day_columns(calendar)
    )
    return enriched_calendar.select(
        F.col("cal_date").alias("trade_date"),
        "trading",
        F.col("prev_trading_day").alias("prev_date"),
    )


def total_by_symbol(
    rows: DataFrame, calendar: DataFrame, *view: str, gathered: bool = False
) -> DataFrame:
    """Compute the screening metrics per symbol: quote count (``n_quotes``) and maximum return (``max_ret``).

    A gain requires two nonzero prices of the same sign and is highest from the smallest previous price to
    the largest current one, by absolute value. This avoids a pairwise join: duplicates and conflicts are
    pre-aggregated on the map side to a daily count, min and max. Set ``gathered`` if the rows are already
    partitioned by symbol; with no shuffle to reduce, they are only sorted, which uses far less memory. Any
    ``view`` columns are additional grouping keys, each combination forming a separate series.
    """
    price = F.col("adj_close")
    positive_price = F.when(price > 0, price)
    abs_negative_price = F.when(price < 0, -price)
    agg_specs = {
        "n_quotes": (F.sum, F.col("n_copies")),
        "low": (F.min, positive_price),
        "high": (F.max, positive_price),
        "negative_low": (F.min, abs_negative_price),
        "negative_high": (F.max, abs_negative_price),
    }
    metric_cols = {
        name: expr if gathered else F.col(name) for name, (_, expr) in agg_specs.items()
    }
    if not gathered:
        by_day = rows.groupBy("symbol", *view, "trade_date")
        rows = by_day.agg(
            *[agg_fn(expr).alias(name) for name, (agg_fn, expr) in agg_specs.items()]
        )

    # The base price is the low of the latest earlier trading day with a price, used only if that is prev_date.
    date_window = Window.partitionBy("symbol", *view).orderBy("unix_date")
    prior_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    base_cols, ratios = {}, []
    for sign in ("", "negative_"):
        low = metric_cols[f"{sign}low"]
        high = metric_cols[f"{sign}high"]
        base = F.col(f"{sign}base")
        candidate = F.struct("trade_date", (-low).alias("negated"))
        base_cols[f"{sign}base"] = F.max(
            F.when((F.col("trading") == 1) & low.isNotNull(), candidate)
        ).over(prior_window)
        ratios.append(
            F.when(base["trade_date"] == F.col("prev_date"), high / -base["negated"])
        )
    return (
        rows.join(F.broadcast(linked_days(calendar)), "trade_date", "left")
        .withColumn("unix_date", F.unix_date("trade_date"))
        .withColumns(base_cols)
        .groupBy("symbol", *view)
        .agg(
            F.sum(metric_cols["n_quotes"]).alias("n_quotes"),
            F.max(F.greatest(*ratios) - 1).alias("max_ret"),
        )
    )


def compute_max_returns(
    prices: DataFrame, calendar: DataFrame, *view: str
) -> DataFrame:
    """Compute ``max_ret``, each symbol's highest return between two nonzero prices of the same sign."""
    return total_by_symbol(
        prices.withColumn("n_copies", F.lit(0)), calendar, *view
    ).drop("n_quotes")


def incomplete_reason(study: Study) -> str:
    return INCOMPLETE_REASON.format(100 * (1 - study.min_complete))


def outlier_reason(study: Study) -> str:
    return OUTLIER_REASON.format(100 * study.max_return)


def screen_reason(calendar: DataFrame, study: Study) -> Column:
    """Return a symbol's exclusion reason based on ``n_quotes`` and ``max_ret``, or null if it passes.

    Quote counts are raw: they include duplicates, missing prices and non-trading days. Negative returns
    are never treated as outliers.
    """
    required_rows = study.required_rows(len(trading_days(calendar, study)))
    return F.when(
        F.col("n_quotes").between(1, required_rows - 1), incomplete_reason(study)
    ).when(F.col("max_ret") > study.max_return, outlier_reason(study))


def apply_screens(
    symbol_metrics: DataFrame, calendar: DataFrame, study: Study
) -> DataFrame:
    """Return each excluded symbol and its reason. The completeness screen takes precedence."""
    return symbol_metrics.select(
        "symbol", screen_reason(calendar, study).alias("reason")
    ).dropna(subset="reason")


def find_exclusions(
    rows: DataFrame, calendar: DataFrame, study: Study, gathered: bool = False
) -> DataFrame:
    """Apply both screens in a single scan of the ``build_counted_rows`` output.

    Set ``gathered`` if the rows are already partitioned by symbol.
    """
    return apply_screens(
        total_by_symbol(rows, calendar, gathered=gathered), calendar, study
    )


def find_incomplete(
    rows: DataFrame, symbol: str, calendar: DataFrame, study: Study
) -> DataFrame:
    """Apply only the completeness screen, weighting rows by ``n_copies`` if that column is present."""
    n_quotes = F.sum("n_copies") if "n_copies" in rows.columns else F.count("*")
    symbol_metrics = (
        rows.filter(
            F.col(symbol).isNotNull()
            & F.col("trade_date").between(study.start, study.end)
        )
        .groupBy(F.col(symbol).alias("symbol"))
        .agg(n_quotes.alias("n_quotes"), F.lit(None).cast("double").alias("max_ret"))
    )
    return apply_screens(symbol_metrics, calendar, study)


def has_skewed_month(prices: DataFrame) -> bool:
    """Return whether any symbol has more than ``PRICES_PER_SALT`` prices in a month.

    Counting by month uses far less memory than counting by day.
    """
    monthly_counts = prices.groupBy("symbol", F.trunc("trade_date", "month")).count()
    return monthly_counts.filter(F.col("count") > PRICES_PER_SALT).count() > 0


def find_skewed_days(
    current: DataFrame, previous: DataFrame, key: list[str]
) -> DataFrame:
    """Return join keys with over ``PRICES_PER_SALT`` prices or pairs, with per-side counts and ``n_rows``."""
    current_counts = current.groupBy(key).agg(F.count("*").alias("n_later"))
    previous_counts = previous.groupBy(key).agg(F.count("*").alias("n_earlier"))
    return (
        current_counts.join(previous_counts, key, "full")
        .withColumn(
            "n_rows",
            F.coalesce(F.col("n_later") * F.col("n_earlier"), "n_later", "n_earlier"),
        )
        .filter(F.col("n_rows") > PRICES_PER_SALT)
    )


def add_salts(
    prices: DataFrame, price: str, this_side: str, other_side: str
) -> DataFrame:
    """Hash each row to one salt for its side of the join and replicate it across the other side's salts.

    Rows are dropped if the other side has no prices for their key, since it then has no salts.
    """
    n_salts, n_other_salts = (
        F.ceil(F.col(f"n_{side}") / PRICES_PER_SALT) for side in (this_side, other_side)
    )
    salted = prices.withColumn(f"{this_side}_salt", F.pmod(F.xxhash64(price), n_salts))
    return salted.withColumn(
        f"{other_side}_salt",
        F.explode(F.sequence(F.lit(0).cast("long"), n_other_salts - 1)),
    )


def pair_prices(
    prices: DataFrame, calendar: DataFrame, base_prices: DataFrame | None = None
) -> DataFrame:
    """Join each stored price to all of its symbol's prices on the previous trading day and compute ``ret``.

    Previous prices come from ``base_prices`` if provided. On bucketed tables the join runs within each
    bucket. However, two days with k prices each produce k * k pairs from an input too small for Spark to
    split, so skewed days use a salted shuffle join instead. Each day's salt count scales with its price
    count, and each pair of salts is joined once, so a row is replicated only in proportion to its matches.
    """
    key = ["symbol", "prev_date"]
    current = prices.join(
        F.broadcast(linked_days(calendar).drop("trading")), "trade_date"
    )
    previous = (prices if base_prices is None else base_prices).select(
        "symbol",
        F.col("trade_date").alias("prev_date"),
        F.col("adj_close").alias("prev_adj_close"),
    )

    def join_prices(
        current: DataFrame, previous: DataFrame, key: list[str]
    ) -> DataFrame:
        # Force a sort-merge join: prices compress so well that Spark would underestimate a large snapshot.
        return (
            current.join(previous.hint("merge"), key)
            .select("symbol", "trade_date", "adj_close", "prev_date", "prev_adj_close")
            .withColumn("ret", F.try_divide("adj_close", "prev_adj_close") - 1)
        )

    if not any(has_skewed_month(df) for df in (prices, base_prices) if df is not None):
        return join_prices(current, previous, key)

    skewed_keys = broadcast_if_small(
        materialize_to_scratch(find_skewed_days(current, previous, key), "crowded-days")
    )
    (n_rows,) = skewed_keys.agg(F.zeroifnull(F.sum("n_rows"))).first()
    unsalted_pairs = join_prices(
        current.join(skewed_keys, key, "left_anti"),
        previous.join(skewed_keys, key, "left_anti"),
        key,
    )

    # An explicit partition count prevents AQE from coalescing the small salted partitions.
    n_partitions = int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(n_partitions, estimate_num_tasks(prices, n_rows))
    salted_key = [*key, "later_salt", "earlier_salt"]
    current = add_salts(current.join(skewed_keys, key), "adj_close", "later", "earlier")
    previous = add_salts(
        previous.join(skewed_keys, key), "prev_adj_close", "earlier", "later"
    )
    current, previous = (
        df.repartition(n_partitions, *salted_key) for df in (current, previous)
    )
    return unsalted_pairs.unionByName(join_prices(current, previous, salted_key))
