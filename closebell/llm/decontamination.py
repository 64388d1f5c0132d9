"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

A window is a sequence of consecutive word shingles of the same length as a benchmark item. Shingles
are weighted by frequency, and a window matches an item when their weighted Jaccard similarity reaches
a threshold. A document's candidates are the items whose fingerprints lie within a Hamming radius of
one of its window fingerprints. A running sum then gives the exact similarity of each window. Exact mode
generates candidates with a prefix filter (Chaudhuri et al., 2006) instead, which has no false negatives.

Shingles absent from the benchmark cannot contribute to any overlap, so the scan can discard nearly all
of the corpus before the first shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.partitioning import broadcast_if_small
from closebell.llm import simhash
from closebell.llm.words import UNSPACED_SCRIPT_PATTERN
from closebell.sources.folders import ensure_checkpoint_dir, materialize_to_scratch

WORD_PATTERN = r"[\p{L}\p{N}]+"
MAX_BROADCAST_ROWS = 2_000_000
STARTS_PER_SECTION = 1_024
# Target false negative rate of the default radius, for edited items exactly at the similarity threshold.
MISS_RATE = 1e-4

PAIR_KEY = ["key", "section", "item"]


def tokenize_words(text: str) -> Column:
    """Split text into words, ignoring case and punctuation. In unspaced scripts, each character is a word."""
    # Uppercasing, unlike lowercasing, makes the German sharp s (U+00DF) match "SS".
    return F.regexp_extract_all(
        F.regexp_replace(F.upper(text), UNSPACED_SCRIPT_PATTERN, " $0 "),
        F.lit(WORD_PATTERN),
        0,
    )


def explode_shingles(
    texts: DataFrame, key: Column, shingle_size: int, keep_short: bool = False
) -> DataFrame:
    """Return one row (key, position, shingle) per hashed word n-gram.

    With ``keep_short``, a text with fewer than ``shingle_size`` words, but at least one, yields one shingle.
    """
    words = F.col("words")
    position = F.col("position")
    n_shingles = F.greatest(
        F.size(words) - (shingle_size - 1),
        F.least(F.size(words), F.lit(int(keep_short))),
    )
    return (
        texts.select(key.alias("key"), tokenize_words("text").alias("words"))
        .select(
            "key",
            words,
            F.posexplode(F.array_repeat(F.lit(0), n_shingles)).alias(
                "position", "slot"
            ),
        )
        .withColumn(
            "shingle",
            F.xxhash64(
                *[F.get(words, position + offset) for offset in range(shingle_size)]
            ),
        )
        .select("key", "position", "shingle")
    )


def jaccard(overlap: Column, size: Column) -> Column:
    """Compute the weighted Jaccard similarity of two multisets of ``size`` shingles from their ``overlap``."""
    return overlap / (2 * size - overlap)


def select_probe_shingles(
    hits: DataFrame, item_shingles: DataFrame, min_similarity: float
) -> DataFrame:
    """Select enough of each item's rarest shingles (item, shingle) that every matching window contains one.

    This prefix filter drops the shingles most frequent in the corpus while their combined overlap stays
    below the threshold, so a common phrase does not pair every document with every item that uses it.
    """
    frequencies = hits.groupBy("shingle").agg(F.count("*").alias("frequency"))
    by_frequency_desc = Window.partitionBy("item").orderBy(
        F.desc_nulls_last("frequency"), "shingle"
    )
    return (
        item_shingles.join(frequencies, "shingle", "left")
        .withColumn("overlap", F.sum("item_weight").over(by_frequency_desc))
        .filter(jaccard(F.col("overlap"), F.col("size")) >= min_similarity)
        .select("item", "shingle")
    )


def assign_hits_to_sections(hits: DataFrame, max_item_size: int) -> DataFrame:
    """Replicate ``hits``, the document shingles found in the benchmark, to the sections that need them.

    A document's window start positions are bucketed into sections, and a hit goes to every section whose
    windows can contain it. This spreads a long document with many hits across tasks.
    """
    position = F.col("position")
    last_section = F.floor(position / STARTS_PER_SECTION)
    first_section = F.floor(
        F.greatest(position - max_item_size + 1, F.lit(0)) / STARTS_PER_SECTION
    )

    # Rows fan out after this shuffle, so set the partition count to stop Spark coalescing small partitions.
    n_partitions = int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sections = hits.withColumn(
        "section", F.explode(F.sequence(first_section, last_section))
    )
    return sections.repartition(n_partitions, "key", "section")


def sum_over_sliding_windows(
    hits: DataFrame, group_cols: list[str], values: dict[str, Column]
) -> DataFrame:
    """Sum ``values`` over each sliding window whose ``start`` is a hit in the section.

    Each hit emits an entry event at its ``first_start`` and an exit event at its own position. The running
    sum just before the exit event is the total for the window starting at that hit.
    """
    start, step = F.col("start"), F.col("step")
    events = F.array(
        F.struct(F.col("first_start").alias("start"), F.lit(1).alias("step")),
        F.struct(F.col("position").alias("start"), F.lit(-1).alias("step")),
    )
    preceding = (
        Window.partitionBy(group_cols)
        .orderBy(start, step.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.select(*group_cols, "size", "shingle", F.inline(events))
        .withColumns(
            {
                name: F.sum(step * value).over(preceding)
                for name, value in values.items()
            }
        )
        .filter(
            (step == -1) & (F.floor(start / STARTS_PER_SECTION) == F.col("section"))
        )
    )


def default_radius(min_similarity: float) -> int:
    """Return the Hamming radius for a window at the threshold that has no other benchmark shingles."""
    overlap_fraction = 2 * min_similarity / (1 + min_similarity)
    return simhash.hamming_radius_for_cosine(overlap_fraction**0.5, MISS_RATE)


def find_simhash_candidates(
    sections: DataFrame,
    item_shingles: DataFrame,
    max_item_size: int,
    min_similarity: float,
    radius: int,
) -> DataFrame:
    """Find section-item pairs (``PAIR_KEY``) with an item-sized window within the Hamming radius.

    A window's fingerprint uses only shingles found in an item of that length, counting each occurrence
    once; other shingles would only add noise. Windows with too few such shingles to reach the threshold
    are skipped.
    """
    counters = simhash.PackedBitCounters(max_item_size)
    votes = counters.cast("shingle")
    n_words = F.col("item.n_words").alias("n_words")
    item_fingerprints = (
        item_shingles.groupBy("item")
        .agg(
            *[
                F.sum(F.col("item_weight") * vote).alias(name)
                for name, vote in votes.items()
            ]
        )
        .select("item", n_words, counters.fingerprint())
    )
    features = item_shingles.select("shingle", n_words, "size").distinct()
    feature_hits = sections.join(
        broadcast_if_small(materialize_to_scratch(features, "voters")), "shingle"
    )
    feature_hits = feature_hits.withColumn(
        "first_start", F.col("position") - F.col("size") + 1
    )
    window_fingerprints = (
        sum_over_sliding_windows(feature_hits, ["key", "section", "n_words"], votes)
        .filter(jaccard(F.col("n_votes"), F.col("size")) >= min_similarity)
        .select("key", "section", "n_words", counters.fingerprint())
        .distinct()
    )
    return (
        simhash.join_within_radius(
            window_fingerprints, item_fingerprints, ["n_words"], radius
        )
        .select(PAIR_KEY)
        .distinct()
    )


def score_windows(
    sections: DataFrame, candidates: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Return the scored windows (key, item, start, size, similarity) for each candidate ``PAIR_KEY``.

    Only windows that start at one of the item's shingles are scored, since shifting a window forward to
    its first matching shingle never reduces the overlap.
    """
    position, size = F.col("position"), F.col("size")
    matches = sections.join(candidates, ["key", "section"]).join(
        item_shingles, ["item", "shingle"]
    )

    # If a shingle occurs w times in an item, only its first w occurrences in a window count. An occurrence
    # thus counts in windows that contain it and start after its w-th predecessor (the lag in the same slot).
    by_shingle = Window.partitionBy(*PAIR_KEY, "shingle").orderBy(position)
    by_slot = Window.partitionBy(*PAIR_KEY, "shingle", "slot").orderBy(position)
    first_start = F.greatest(position - size, F.lag(position).over(by_slot)) + 1

    with_slots = matches.withColumn(
        "slot", F.row_number().over(by_shingle) % F.col("item_weight")
    )
    windows = sum_over_sliding_windows(
        with_slots.withColumn("first_start", first_start),
        PAIR_KEY,
        {"overlap": F.lit(1)},
    )
    return windows.select(
        "key",
        "item",
        "start",
        size,
        jaccard(F.col("overlap"), size).alias("similarity"),
    )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_size: int = 3,
    min_similarity: float = 0.5,
    radius: int | None = None,
    exact: bool = False,
) -> DataFrame:
    """Find verbatim or lightly edited occurrences of ``benchmark`` items (item_id, text) in documents.

    Returns the best window per document and item: doc_id, text_hash (xxhash64 of the text, to distinguish
    rows sharing an id), item_id, first_word (zero-based), n_words and similarity, which is exact and at
    least ``min_similarity``. Windows start at one of the item's shingles, and ties are broken by earliest
    start.

    Verbatim items are always found. Edited items are found if their 60-bit fingerprint is within Hamming
    distance ``radius``. The default radius is derived from the threshold (24 at 0.5) and has a false
    negative rate of about ``MISS_RATE`` for long items exactly at the threshold. The rate is higher for
    items that are very short, repetitive or mixed with other items. With ``exact``, every pair with a
    window that reaches the threshold is found.

    An item shorter than a shingle matches wherever its words appear consecutively, so remove items such
    as "yes" from the benchmark first. Null texts and texts without words match nothing, and texts are
    searched in full regardless of length. A window may extend past the end of a text, in which case the
    missing shingles count as mismatches. Duplicate rows count once, and null is a valid id. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    ensure_checkpoint_dir(docs.sparkSession)
    text_hash = F.xxhash64("text").alias("text_hash")

    distinct_items = benchmark.select("item_id", "text").distinct()
    item_key = F.struct(
        "item_id", text_hash, F.size(tokenize_words("text")).alias("n_words")
    )
    item_shingles = (
        explode_shingles(distinct_items, item_key, shingle_size, keep_short=True)
        .groupBy(F.col("key").alias("item"), "shingle")
        .agg(F.count("*").alias("item_weight"))
        .withColumn(
            "size", F.sum("item_weight").over(Window.partitionBy("item")).cast("int")
        )
        .checkpoint()
    )
    lengths = F.collect_set(F.least("item.n_words", F.lit(shingle_size)))
    n_rows, max_item_size, lengths = (
        item_shingles.agg(F.count("*"), F.max("size"), lengths).fillna(1).first()
    )
    can_broadcast = n_rows <= MAX_BROADCAST_ROWS
    shingle_index = F.broadcast(item_shingles) if can_broadcast else item_shingles

    key = F.struct("doc_id", text_hash)
    shingle_dfs = [
        explode_shingles(docs, key, length) for length in lengths or [shingle_size]
    ]
    doc_shingles = reduce(lambda acc, df: acc.union(df), shingle_dfs)
    hits = (
        doc_shingles.join(shingle_index, "shingle", "left_semi").distinct().checkpoint()
    )
    sections = assign_hits_to_sections(hits, max_item_size)
    if exact:
        probes = select_probe_shingles(hits, item_shingles, min_similarity)
        probes = F.broadcast(probes) if can_broadcast else probes
        candidates = sections.join(probes, "shingle").select(PAIR_KEY).distinct()
    else:
        radius = default_radius(min_similarity) if radius is None else radius
        candidates = find_simhash_candidates(
            sections, item_shingles, max_item_size, min_similarity, radius
        )

    start = F.col("start")
    by_similarity_desc = Window.partitionBy("key", "item").orderBy(
        F.desc("similarity"), start
    )
    return (
        score_windows(sections, candidates, shingle_index)
        .filter(F.col("similarity") >= min_similarity)
        .withColumn("place", F.row_number().over(by_similarity_desc))
        .filter(F.col("place") == 1)
        .select(
            "key.*",
            "item.item_id",
            start.alias("first_word"),
            "item.n_words",
            "similarity",
        )
    )


def drop_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_benchmark_passages``, preserving all columns."""
    contaminated_keys = (
        passages.select(F.struct("doc_id", "text_hash").alias("key"))
        .distinct()
        .checkpoint()
    )
    if contaminated_keys.count() <= MAX_BROADCAST_ROWS:
        contaminated_keys = F.broadcast(contaminated_keys)
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))
    return docs.join(contaminated_keys, key == contaminated_keys["key"], "left_anti")


def benchmark_contamination(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and highest similarity."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    matches = (
        find_benchmark_passages(docs, benchmark, exact=exact)
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("items"),
            F.max("similarity").alias("similarity"),
        )
    )
    return (
        docs.select(
            "doc_id",
            F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"),
        )
        .join(matches, "key", "left")
        .select(
            "doc_id",
            F.col("similarity").isNotNull().alias("contaminated"),
            F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
            F.concat_ws(",", F.col("items").cast("array<string>")).alias("items"),
        )
    )
