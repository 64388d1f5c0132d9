"""Apply the vendor's correction messages to stored quotes, and keep their history.

Quotes are keyed by ticker and trade date. Messages can arrive out of order or duplicated, so
every job keeps the message with the latest ``issued_at``, breaking ties by highest ``update_id``.
The latest messages are persisted with the tables, so messages can be split across runs in any
order, reapplying them is idempotent, and late-arriving quotes still receive earlier corrections.

The tables are partitioned by month. A run rewrites only the partitions affected by a newer message
or a new quote file.
"""

import math
from collections import Counter
from collections.abc import Callable
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions import partitioning
from closebell.functions.measures import day_bitmap, day_bucket, finite_or_null
from closebell.functions.partitioning import (
    add_first_position,
    broadcast_if_small,
    number_rows,
)
from closebell.sources import schemas
from closebell.sources.arrivals import take_new_files
from closebell.sources.folders import (
    next_version_path,
    new_scratch_path,
    materialize_to_scratch,
)
from closebell.sources.store import Store, month_partition

KEY = ["ticker", "trade_date"]
# The key prefixed with its month partition. Grouping by it after repartition_by_month needs no shuffle.
MONTH_KEY = ["part", *KEY]
# Messages are compared by these columns, in this order.
MESSAGE_COLUMNS = ["issued_at", "update_id", "is_present", "adj_close"]
UPDATED_QUOTES_SCHEMA = f"{schemas.QUOTES}, updated boolean"
LATEST_MESSAGES_SCHEMA = (
    "ticker string, trade_date date, issued_at timestamp_ntz, update_id bigint, "
    "is_present boolean, adj_close double"
)

# One row per key, holding the latest delivered quote and the message applied to it. A withdrawn
# quote is kept as a tombstone (is_present = false), so an older message cannot restore it.
CURRENT_PRICES_SCHEMA = (
    "ticker string, trade_date date, was_present boolean, loaded_at timestamp_ntz, old_adj_close double, "
    "issued_at timestamp_ntz, update_id bigint, is_present boolean, adj_close double"
)


def last_word(messages: DataFrame) -> DataFrame:
    """Deduplicate ``LATEST_MESSAGES_SCHEMA`` rows, keeping the latest message per key."""
    return (
        messages.groupBy(KEY)
        .agg(F.max(F.struct(MESSAGE_COLUMNS)).alias("winner"))
        .select(*KEY, "winner.*")
    )


def get_latest_messages(updates: DataFrame) -> DataFrame:
    """Return the latest message per key, as ``is_present`` and ``adj_close`` with its timestamp and ID."""
    is_present = ~F.coalesce("withdrawn", F.lit(False))
    columns = {
        "is_present": is_present,
        "adj_close": F.when(is_present, finite_or_null("adj_close")),
    }
    return last_word(updates.dropna(subset=KEY).withColumns(columns))


def read_latest_messages(store: Store, table: str) -> DataFrame:
    """Read the latest message per key from a table written by ``append_newer_messages``."""
    return last_word(store.read(table, LATEST_MESSAGES_SCHEMA))


def append_newer_messages(
    store: Store, table: str, updates: DataFrame
) -> DataFrame | None:
    """Append each key's latest message if newer than any stored. Return the appended rows, or None if empty."""
    version = F.struct("issued_at", "update_id")
    stored_versions = read_latest_messages(store, table).select(
        *KEY, version.alias("to_beat")
    )
    new_messages = (
        get_latest_messages(updates)
        .join(stored_versions, KEY, "left")
        .filter(F.col("to_beat").isNull() | (version > F.col("to_beat")))
        .drop("to_beat")
    )
    new_messages = materialize_to_scratch(new_messages, "new-messages")
    return (
        None
        if new_messages.isEmpty()
        else store.write(table, new_messages, append=True)
    )


def repartition_by_month(rows: DataFrame, n_rows: int, n_months: int) -> DataFrame:
    """Range-partition rows by ``part`` and ticker, scaling the partition count with the row count.

    Each task then writes only a few months. A ticker's rows for a month are co-located, so they compress
    equally well regardless of market size.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(n_rows / partitioning.ROWS_PER_TASK), min(n_months, n_cores)
    )
    return rows.repartitionByRange(n_tasks, "part", "ticker")


def split_stored_for_merge(
    store: Store,
    table: str,
    schema: str,
    changes: DataFrame,
    change_counts: Counter[int],
) -> tuple[DataFrame, DataFrame, int]:
    """Split the changed months into (rows to merge, unaffected rows, estimated number of rows to merge).

    ``change_counts`` holds the number of changes per month. Months with the fewest changes are split by key,
    so a late-arriving quote pulls no other rows into the merge, however large its batch. The remaining
    months are split by ticker if their stored rows outnumber their changes.
    """
    months = sorted(
        (month for month in change_counts if store.folders(table, [month])),
        key=change_counts.get,
    )
    running_totals = zip(months, accumulate(change_counts[month] for month in months))
    sparse_months = {
        month
        for month, total in running_totals
        if total <= partitioning.MAX_BROADCAST_ROWS // 10
    }
    n_sparse = sum(change_counts[m] for m in sparse_months)
    is_sparse = month_partition("trade_date").isin(sparse_months)

    affected = store.read(table, schema, set(months) - sparse_months)
    n_affected = affected.count()
    unaffected = affected.limit(0)
    if n_affected > change_counts.total() - n_sparse:
        affected, unaffected = partitioning.split_by_keys(
            affected, changes.filter(~is_sparse).select("ticker")
        )
        n_affected = affected.count()
    if sparse_months:
        changed_keys = materialize_to_scratch(
            changes.filter(is_sparse).select(KEY).distinct(), "changed-keys"
        )
        matched, unmatched = partitioning.split_by_keys(
            store.read(table, schema, sparse_months), changed_keys
        )
        affected = affected.unionByName(matched)
        unaffected = unaffected.unionByName(unmatched)
    return affected, unaffected, n_affected + n_sparse


def merge_into_months(
    store: Store,
    table: str,
    schema: str,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> set[date]:
    """Merge changes by rewriting the affected month partitions, and return the affected dates.

    ``merge_fn`` reduces any mix of stored, new and already merged rows per ``MONTH_KEY`` to the rows to
    keep. A single range shuffle serves both the merge and the monthly output layout. Skewed tickers are
    also pre-aggregated with ``merge_fn`` so they do not overload a partition. Stored rows that the
    changes cannot affect are copied unchanged; see ``split_stored_for_merge``.
    """
    day_counts = (
        changes.groupBy("trade_date")
        .count()
        .withColumn("part", month_partition("trade_date"))
        .collect()
    )
    change_counts = sum(
        (Counter({month: n_rows}) for _, n_rows, month in day_counts), Counter()
    )
    months = set(change_counts)
    n_changes = change_counts.total()
    if not months:
        return set()
    affected, unaffected, n_affected = split_stored_for_merge(
        store, table, schema, changes, change_counts
    )

    rows = affected.unionByName(changes, allowMissingColumns=True).withColumn(
        "part", month_partition("trade_date")
    )
    if n_changes > partitioning.ROWS_PER_TASK:
        is_skewed = F.col("ticker").isin(
            partitioning.find_skewed_symbols(changes, "ticker")[1]
        )
        rows = rows.filter(~is_skewed).unionByName(merge_fn(rows.filter(is_skewed)))
    merged = merge_fn(repartition_by_month(rows, n_affected + n_changes, len(months)))
    store.write_parts(
        table,
        merged.unionByName(
            unaffected.withColumn("part", month_partition("trade_date"))
        ),
        months,
    )
    return {row.trade_date for row in day_counts}


def settle_prices(rows: DataFrame) -> DataFrame:
    """Merge current prices, quotes and messages into one ``CURRENT_PRICES_SCHEMA`` row per ``part`` and key.

    Quotes come from ``quotes_to_changes`` and messages follow ``LATEST_MESSAGES_SCHEMA``. The latest quote
    per key is kept, breaking ties by highest price. Any message takes precedence over all quotes.
    """
    quote = F.when(F.col("was_present"), F.struct("loaded_at", "old_adj_close"))
    message = F.when(F.col("update_id").isNotNull(), F.struct(MESSAGE_COLUMNS))
    is_corrected = F.col("message").isNotNull()
    price = F.when(is_corrected, F.col("message.adj_close")).otherwise(
        F.col("delivery.old_adj_close")
    )
    return (
        rows.groupBy(MONTH_KEY)
        .agg(F.max(quote).alias("delivery"), F.max(message).alias("message"))
        .select(
            *MONTH_KEY,
            F.col("delivery").isNotNull().alias("was_present"),
            "delivery.*",
            "message.issued_at",
            "message.update_id",
            (~is_corrected | F.col("message.is_present")).alias("is_present"),
            price.alias("adj_close"),
        )
    )


def quotes_to_changes(quotes: DataFrame) -> DataFrame:
    """Convert quotes to change rows for ``settle_prices``, dropping those with a null key."""
    return quotes.dropna(subset=KEY).select(
        *KEY,
        F.lit(True).alias("was_present"),
        "loaded_at",
        finite_or_null("adj_close").alias("old_adj_close"),
    )


def merge_current_prices(store: Store, changes: DataFrame) -> None:
    """Upsert quote changes or latest messages into the ``current_prices`` table."""
    merge_into_months(
        store, "current_prices", CURRENT_PRICES_SCHEMA, changes, settle_prices
    )


def validate_unique_price_keys(prices: DataFrame, table_name: str) -> None:
    """Raise ValueError if any (ticker, trade_date) key contains a null or is duplicated.

    Each ticker's dates are counted with bitmaps, so a valid table shuffles only one row per date bucket.
    """
    buckets = prices.groupBy("ticker", day_bucket("trade_date")).agg(
        (F.count("*") == F.zeroifnull(F.bit_count(day_bitmap("trade_date")))).alias(
            "is_sound"
        )
    )
    if not buckets.filter(F.col("ticker").isNull() | ~F.col("is_sound")).isEmpty():
        schemas.require_unique_key(prices, KEY, table_name)


def quote_price_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update prices in the ``updated_quotes`` table for rows that match a correction message.

    Messages never insert or delete rows: a withdrawal or a null price sets the price to null. Quote files
    that are new since the last run are appended first, and also receive earlier corrections.
    Only rows for tickers that have a message are shuffled.
    """
    store = Store(spark, out_dir or new_scratch_path(spark, "price-update"))
    updates = spark.read.schema(schemas.QUOTE_UPDATES).parquet(
        f"{data_dir}/quote_updates.parquet"
    )

    new_files = take_new_files(store, "updated_files", f"{data_dir}/eod_quotes.parquet")
    months = set()
    if new_files:
        quotes = spark.read.schema(schemas.QUOTES).parquet(*new_files.paths)
        quotes = quotes.withColumns(
            {"adj_close": finite_or_null("adj_close"), "updated": F.lit(False)}
        )
        # Each task writes one file per month, so coalesce to avoid small files.
        n_tasks = max(math.ceil(quotes.count() / partitioning.ROWS_PER_TASK), 1)
        quotes_by_month = quotes.coalesce(n_tasks).withColumn(
            "part", month_partition("trade_date")
        )
        months = set(
            store.write_parts(
                "updated_quotes", quotes_by_month, None if new_files.replace_all else []
            )
        )
    new_messages = append_newer_messages(store, "price_messages", updates)
    if new_messages is not None:
        months |= {
            month
            for (month,) in new_messages.select(month_partition("trade_date"))
            .distinct()
            .collect()
        }

    messages = read_latest_messages(store, "price_messages").filter(
        month_partition("trade_date").isin(months)
    )
    messages = materialize_to_scratch(
        messages.select(*KEY, F.struct("adj_close").alias("winner")), "winners"
    )
    months = {
        month
        for (month,) in messages.select(month_partition("trade_date"))
        .distinct()
        .collect()
    }
    if months:
        # Both sides are read from files, so Spark can split a join partition skewed by a heavily duplicated quote.
        stored_quotes = store.read("updated_quotes", UPDATED_QUOTES_SCHEMA, months)
        affected, unaffected = partitioning.split_by_keys(
            stored_quotes, messages.select("ticker")
        )
        joined = affected.join(broadcast_if_small(messages), KEY, "left")
        is_updated = F.col("winner").isNotNull()
        price = F.when(is_updated, F.col("winner.adj_close")).otherwise(
            F.col("adj_close")
        )
        corrected = joined.select(
            *KEY, price.alias("adj_close"), "loaded_at", is_updated.alias("updated")
        )
        corrected = corrected.withColumn("part", month_partition("trade_date")).hint(
            "rebalance", "part"
        )
        output_rows = corrected.unionByName(
            unaffected.withColumn("part", month_partition("trade_date"))
        )
        n_tasks = partitioning.estimate_num_tasks(affected, affected.count())
        with partitioning.setting_at_least(
            spark, "spark.sql.shuffle.partitions", n_tasks
        ):
            store.write_parts("updated_quotes", output_rows, months)
    if new_files or new_messages is not None:
        store.publish()
    return store.read("updated_quotes", UPDATED_QUOTES_SCHEMA)


def quote_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert messages into the ``current_prices`` table and return the quotes that are not withdrawn.

    ``origin`` indicates whether a quote was kept as delivered, updated or inserted. Quote files that are new
    since the last run are merged first. Quotes and messages with a null key go to ``quarantined_quotes``
    and ``quarantined_messages``.
    """
    store = Store(spark, out_dir or new_scratch_path(spark, "upsert"))
    updates = spark.read.schema(schemas.QUOTE_UPDATES).parquet(
        f"{data_dir}/quote_updates.parquet"
    )

    has_null_key = F.col("ticker").isNull() | F.col("trade_date").isNull()
    new_files = take_new_files(
        store, "upserted_files", f"{data_dir}/eod_quotes.parquet"
    )
    pending_messages = append_newer_messages(store, "upserted_messages", updates)
    if new_files.replace_all:
        store.tables.pop("current_prices", None)
        pending_messages = materialize_to_scratch(
            read_latest_messages(store, "upserted_messages"), "winners"
        )
    if new_files:
        quotes = spark.read.schema(schemas.QUOTES).parquet(*new_files.paths)
        store.write(
            "quarantined_quotes",
            quotes.filter(has_null_key),
            append=not new_files.replace_all,
        )
        merge_current_prices(store, quotes_to_changes(quotes))
    if pending_messages is not None:
        merge_current_prices(store, pending_messages)
    new_rejects = updates.filter(has_null_key).subtract(
        store.read("quarantined_messages", schemas.QUOTE_UPDATES)
    )
    store.write("quarantined_messages", new_rejects, append=True)

    merged = store.read("current_prices", CURRENT_PRICES_SCHEMA)
    validate_unique_price_keys(merged, "the merged price table")
    store.publish()
    origin = (
        F.when(F.col("update_id").isNull(), "kept")
        .when(F.col("was_present"), "updated")
        .otherwise("inserted")
    )
    return merged.filter(F.col("is_present")).select(
        *KEY, "adj_close", origin.alias("origin")
    )


def correction_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every corrected version of a quote with its validity interval (SCD Type 2).

    A vendor stuck in a loop can send any number of messages for one quote. To avoid that skew,
    messages get a global row number instead of using a per-key window, and each is joined to its
    successor on that number.
    """
    out_dir = out_dir or new_scratch_path(spark, "history")
    updates = spark.read.schema(schemas.QUOTE_UPDATES).parquet(
        f"{data_dir}/quote_updates.parquet"
    )

    key_cols = ["ticker", "trade_date"]
    messages = (
        updates.filter(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull())
        .fillna(False, ["withdrawn"])
        .withColumn(
            "adj_close", F.when(~F.col("withdrawn"), finite_or_null("adj_close"))
        )
        .distinct()
    )
    numbered_messages = number_rows(messages, [*key_cols, "issued_at", "update_id"])

    next_versions = numbered_messages.select(
        *key_cols,
        (F.col("position") - 1).alias("position"),
        F.col("issued_at").alias("valid_to"),
    )
    history = (
        add_first_position(numbered_messages, key_cols)
        .join(next_versions, [*key_cols, "position"], "left")
        .select(
            "update_id",
            *key_cols,
            (F.col("position") - F.col("first_position") + 1)
            .cast("int")
            .alias("version_no"),
            "adj_close",
            "withdrawn",
            F.col("issued_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )

    path = next_version_path(spark, f"{out_dir}/correction_history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)
