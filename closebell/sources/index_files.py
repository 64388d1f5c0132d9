"""Load downloaded index histories, from files or a table of text lines, into a keyed table.

Downloads mix two date formats, quote and pad numbers, and may be truncated, repeat dates or overlap.
Every line is classified as exactly one of: skipped, invalid, duplicate or loaded.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.partitioning import broadcast_if_small
from closebell.sources import schemas
from closebell.sources.folders import (
    ensure_checkpoint_dir,
    qualify_path,
    new_scratch_path,
    materialize_to_scratch,
)
from closebell.sources.store import Store

NUMERIC_COLUMNS = [
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close",
    "volume",
]

# Read fields as strings, because Spark's built-in number and date parsing is too permissive.
RAW_RECORD_SCHEMA = ", ".join(
    f"{name} string" for name in ["trade_date", *NUMERIC_COLUMNS]
)

CSV_FIELD_PATTERN = r'(?: *+"[^"]*+" *+|[^",]*+)'
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
NULL_MARKERS = ["", "-", "null"]

# The index table records each bar's source file and line for lineage.
INDEX_BARS_SCHEMA = f"{schemas.INDICES}, file_id bigint, line_no int"
QUARANTINED_LINES_SCHEMA = (
    "file_id bigint, line_no int, symbol string, line_text string, reason string"
)
MANIFEST_SCHEMA = "file string, file_id bigint, symbol string"


def parse_date(text: Column) -> Column:
    """Parse an ISO (2016-03-07) or US (3/7/2016) date, returning null for anything else."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd")).when(
        text.rlike(US_DATE_PATTERN), F.try_to_date(text, "M/d/yyyy")
    )


def read_downloads(spark: SparkSession, download_dir: str) -> DataFrame:
    """Read a download directory as one row per line, matching ``schemas.INDEX_FILE_LINES``.

    Downloads are read recursively from ``files``. Their contents do not identify the index, so
    ``manifest.csv`` (with a header row) maps each path relative to ``files`` to a file_id and symbol.
    A file missing from the manifest fails the load.

    Large files are split across tasks. Each task numbers its own lines, and cumulative line counts
    provide the offsets within the file.
    """
    root = f"{qualify_path(spark, download_dir)}/files/"
    manifest_df = spark.read.csv(
        f"{download_dir}/manifest.csv",
        MANIFEST_SCHEMA,
        mode="FAILFAST",
        **schemas.CSV_READ_OPTIONS,
    )
    schemas.require_unique_key(manifest_df, ["file"], "the manifest")

    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    relative_path = F.substring(
        path, F.instr(path, root.split(":", 1)[1]) + len(root.split(":", 1)[1]), 1 << 30
    )
    lines_df = spark.read.text(root, recursiveFileLookup=True).select(
        relative_path.alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialize_to_scratch(lines_df, "downloaded-lines")
    cumulative_window = Window.partitionBy("file").orderBy("block")
    blocks_df = materialize_to_scratch(
        lines_df.groupBy("file", "block")
        .agg(F.count("*").alias("n_lines"), F.max("line_id").alias("last_id"))
        .withColumn(
            "id_offset", F.sum("n_lines").over(cumulative_window) - F.col("last_id")
        )
        .join(manifest_df, "file", "left"),
        "downloaded-blocks",
    )
    unmatched_block = blocks_df.filter(F.col("file_id").isNull()).first()
    if unmatched_block:
        raise ValueError(
            f"the manifest of {download_dir} gives no file_id for {unmatched_block.file}"
        )
    return lines_df.join(broadcast_if_small(blocks_df), ["file", "block"]).select(
        "file_id",
        "symbol",
        (F.col("line_id") + F.col("id_offset")).cast("int").alias("line_no"),
        "line_text",
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into typed bar columns, adding ``skipped``, ``valid`` and a ``problem`` for invalid lines."""
    text, symbol = F.col("line_text"), F.col("symbol")
    is_skipped = (F.col("line_no") == 1) | text.rlike(r"\A[, ]*+\z")
    is_well_formed = text.rlike(
        rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{5,6}}\z"
    ) & ~text.rlike(r"\p{Cntrl}")
    record = F.from_csv(
        text, RAW_RECORD_SCHEMA, {"escape": '"', "ignoreLeadingWhiteSpace": "true"}
    )
    records_df = lines_df.withColumns(
        {"skipped": is_skipped, "record": F.when(is_well_formed, record)}
    )

    bar_cols = {"trade_date": parse_date(F.trim("record.trade_date"))}
    has_invalid_number = F.lit(False)
    for col_name in NUMERIC_COLUMNS:
        field = F.trim(f"record.{col_name}")
        number_text = F.replace(field, F.lit(","))
        bar_cols[col_name] = F.when(
            number_text.rlike(NUMBER_PATTERN), number_text.try_cast("double")
        )
        has_invalid_number = has_invalid_number | (
            F.col(col_name).isNull() & ~field.isin(NULL_MARKERS)
        )

    # An empty seventh field gives a null volume, but volume defaults to 0 if the column is absent.
    has_volume = text.rlike(rf"\A(?:{CSV_FIELD_PATTERN},){{6}}")
    bar_cols["volume"] = F.when(has_volume, bar_cols["volume"]).otherwise(0.0)

    rejection_reason = (
        F.when(F.col("record").isNull(), "malformed_record")
        .when(F.col("trade_date").isNull(), "bad_date")
        .when(has_invalid_number, "bad_number")
        .when(symbol.isNull(), "null_symbol")
        .when(F.length(symbol) > schemas.MAX_SYMBOL_LENGTH, "symbol_too_long")
    )
    return (
        records_df.withColumns(bar_cols)
        .withColumn("problem", F.when(~F.col("skipped"), rejection_reason))
        .withColumn("valid", ~F.col("skipped") & F.col("problem").isNull())
        .drop("record")
    )


def append_new_bars(store: Store, lines_df: DataFrame) -> DataFrame:
    """Parse the lines, append new bars to ``index_bars`` and return the inserted rows.

    Valid lines are deduplicated by symbol and date, keeping the first line of the earliest file.
    Existing bars are never updated, so reloading the same files is idempotent.
    Invalid and duplicate lines are appended once to ``quarantined_lines`` with a rejection reason.
    """
    parsed_df = materialize_to_scratch(
        parse_lines(lines_df).filter(~F.col("skipped")), "parsed-lines"
    )

    key_cols = ["symbol", "trade_date"]
    new_bars_df = (
        parsed_df.filter(F.col("valid"))
        .groupBy(*key_cols)
        .agg(F.min(F.struct("file_id", "line_no", *NUMERIC_COLUMNS)).alias("bar"))
        .select(*key_cols, "bar.*")
        .join(store.read("index_bars", INDEX_BARS_SCHEMA), key_cols, "left_anti")
    )
    inserted_df = store.write("index_bars", new_bars_df, append=True)
    bars_df = store.read("index_bars", INDEX_BARS_SCHEMA)
    schemas.require_unique_key(bars_df, key_cols, "the index table")

    line_key = F.struct("file_id", "line_no", "symbol").alias("line")
    processed_df = bars_df.select(line_key).unionByName(
        store.read("quarantined_lines", QUARANTINED_LINES_SCHEMA).select(line_key)
    )
    quarantined_df = (
        parsed_df.select(
            line_key,
            "line_text",
            F.coalesce("problem", F.lit("duplicate")).alias("reason"),
        )
        .join(processed_df, "line", "left_anti")
        .select("line.*", "line_text", "reason")
    )
    store.write("quarantined_lines", quarantined_df, append=True)
    return inserted_df


def load_index_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new bars from ``index_file_lines`` into ``index_bars`` and return the full table."""
    store = Store(spark, out_dir or new_scratch_path(spark, "index-load"))
    lines_df = spark.read.schema(schemas.INDEX_FILE_LINES).parquet(
        f"{data_dir}/index_file_lines.parquet"
    )

    append_new_bars(store, lines_df)
    # If the output directory contains a warehouse, force its next refresh to rescreen all symbols.
    store.tables.pop("symbol_totals", None)
    store.publish()
    return store.read("index_bars", schemas.INDICES)


def audit_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load: count skipped, invalid, duplicate and loaded lines per file, with the loaded date range."""
    lines_df = spark.read.schema(schemas.INDEX_FILE_LINES).parquet(
        f"{data_dir}/index_file_lines.parquet"
    )

    ensure_checkpoint_dir(spark)
    parsed_df = (
        parse_lines(lines_df)
        .select("file_id", "line_no", "symbol", "trade_date", "skipped", "valid")
        .checkpoint()
    )
    line_counts_df = parsed_df.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if("skipped").alias("n_skipped"),
        F.count_if("valid").alias("n_valid"),
    )
    # Exactly one line per symbol and date is loaded, from the earliest file, so line order is irrelevant here.
    load_stats_df = (
        parsed_df.filter(F.col("valid"))
        .groupBy("symbol", "trade_date")
        .agg(F.min("file_id").alias("file_id"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_loaded"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    return (
        line_counts_df.join(load_stats_df, "file_id", "left")
        .fillna(0, ["n_loaded"])
        .select(
            "file_id",
            "n_lines",
            "n_skipped",
            (F.col("n_lines") - F.col("n_skipped") - F.col("n_valid")).alias(
                "n_invalid"
            ),
            (F.col("n_valid") - F.col("n_loaded")).alias("n_duplicate"),
            "n_loaded",
            "first_date",
            "last_date",
        )
    )
