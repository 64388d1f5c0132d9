"""Measure how far each source's term distribution diverges from the other sources in its language.

Terms are counted using stripes with in-mapper combining (Lin and Dyer, 2010). Each task aggregates whole
documents into a hash table that maps (lang, term) to a stripe: the term's document frequency and its
count in each source. When the table is full, it is spilled to the shuffle, where stripes are merged by
term. Even the most frequent term is therefore shuffled only once per spill.

A merged stripe holds all statistics for its term. Together with the per-source totals, it gives the
term's contribution to the distance between any two sources and its overrepresentation in each source.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.partitioning import broadcast_if_small
from closebell.llm.words import NOT_LETTERS, iter_slices, split_words
from closebell.sources.folders import materialize_to_scratch

STRIPES_SCHEMA = (
    "lang string, term string, n_docs long, sources array<string>, counts array<long>"
)
FINDINGS_SCHEMA = "lang string, source string, part string, item string, value long"
CELLS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "term": pa.string(),
        "source": pa.string(),
        "n_docs": pa.int64(),
        "n": pa.int64(),
    }
)

# Per-task memory limits: the number of cells (one term in one source) buffered before a spill, the
# number of term-by-source matrix cells compared, and the number of sources reported on.
CELLS_PER_SPILL = 1_000_000
CELLS_PER_SHARD = 500_000
SOURCES_PER_BLOCK = 256
# Small vocabularies are still spread across shuffle partitions, subject to this minimum shard size.
MIN_TERMS_PER_SHARD = 100


def count_cells(docs: pa.RecordBatch) -> pa.Table:
    """Count documents and occurrences per (lang, term, source) in whole documents, as ``CELLS_SCHEMA``."""
    words = split_words(docs["text"], NOT_LETTERS)
    langs = docs["lang"].dictionary_encode()
    sources = docs["source"].dictionary_encode()
    doc_term_keys, term_counts = np.unique(
        words.text_of << 32 | words.codes, return_counts=True
    )
    doc_indices = doc_term_keys >> 32
    key_columns = {
        "lang": langs.indices.to_numpy()[doc_indices],
        "term": doc_term_keys & 0xFFFFFFFF,
        "source": sources.indices.to_numpy()[doc_indices],
    }
    cells = pa.table({**key_columns, "n": term_counts}).group_by(
        list(key_columns), use_threads=False
    )
    cells = cells.aggregate([("n", "count"), ("n", "sum")])
    dictionaries = (langs.dictionary, words.vocabulary, sources.dictionary)
    decoded = [
        values.take(cells[column]) for column, values in zip(key_columns, dictionaries)
    ]
    return pa.table([*decoded, cells["n_count"], cells["n_sum"]], schema=CELLS_SCHEMA)


def aggregate_cells(cells: list[pa.Table]) -> pa.Table:
    """Sum partial counts into one cell per (lang, term, source)."""
    group_keys = ["lang", "term", "source"]
    grouped = pa.concat_tables(cells).group_by(group_keys, use_threads=False)
    sums = grouped.aggregate([("n_docs", "sum"), ("n", "sum")])
    return sums.select([*group_keys, "n_docs_sum", "n_sum"]).rename_columns(
        CELLS_SCHEMA.names
    )


def to_stripes(cells: pa.Table) -> pa.Table:
    stripes = cells.group_by(["lang", "term"], use_threads=False)
    stripes = stripes.aggregate([("n_docs", "sum"), ("source", "list"), ("n", "list")])
    return stripes.rename_columns(
        {"n_docs_sum": "n_docs", "source_list": "sources", "n_list": "counts"}
    )


def to_cells(stripes: pa.RecordBatch) -> pa.Table:
    """Flatten stripes into cells, assigning each stripe's full document count to its first cell."""
    stripe_indices = stripes["counts"].value_parent_indices().to_numpy()
    n_docs = stripes["n_docs"].to_numpy()[stripe_indices] * (
        np.diff(stripe_indices, prepend=-1) > 0
    )
    keys = [stripes[name].take(stripe_indices) for name in ("lang", "term")]
    return pa.table(
        [*keys, stripes["sources"].flatten(), n_docs, stripes["counts"].flatten()],
        schema=CELLS_SCHEMA,
    )


def count_stripes(
    docs: DataFrame, min_documents: int, cells_per_spill: int = CELLS_PER_SPILL
) -> DataFrame:
    """Return one ``STRIPES_SCHEMA`` row per (lang, term) found in at least ``min_documents`` documents."""

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for doc_slice in (
            batch_slice for batch in batches for batch_slice in iter_slices(batch)
        ):
            buffer.append(count_cells(doc_slice))
            if sum(map(len, buffer)) > 2 * cells_per_spill:
                buffer = [aggregate_cells(buffer)]
                if len(buffer[0]) > cells_per_spill:
                    yield from to_stripes(buffer.pop()).to_batches(10_000)
        if buffer:
            yield from to_stripes(aggregate_cells(buffer)).to_batches(10_000)

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge stripes by key. Input is sorted, so only a batch's last term can continue in the next."""
        meets_min_documents = pc.field("n_docs") >= min_documents
        pending_cells = CELLS_SCHEMA.empty_table()
        for batch in batches:
            cells = aggregate_cells([pending_cells, to_cells(batch)])
            is_last_key = (pc.field("lang") == batch["lang"][-1]) & (
                pc.field("term") == batch["term"][-1]
            )
            pending_cells = cells.filter(is_last_key)
            yield from to_stripes(cells.filter(~is_last_key)).filter(
                meets_min_documents
            ).to_batches()
        yield from to_stripes(pending_cells).filter(meets_min_documents).to_batches()

    partials = docs.select("lang", "source", "text").mapInArrow(
        combine_partition, STRIPES_SCHEMA
    )
    return (
        partials.repartition("lang", "term")
        .sortWithinPartitions("lang", "term")
        .mapInArrow(merge_stripes, STRIPES_SCHEMA)
    )


def scaled_frequencies(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """Compute 1 + floor(10**9 * counts / totals). Long division avoids int64 overflow up to 9 * 10**15."""
    quotients, remainders = np.divmod(counts, totals)
    for _ in range(3):
        digits, remainders = np.divmod(remainders * 1000, totals)
        quotients = quotients * 1000 + digits
    return quotients + 1


def compare_shard(
    block: int, stripes: pa.Table, source_totals: pa.Table, smoothing: int, n_terms: int
) -> pa.Table:
    """Compute partial ``FINDINGS_SCHEMA`` rows for one term shard and one source block of a language."""
    stripes, source_totals = stripes.sort_by("term"), source_totals.sort_by("source")
    sources = source_totals["source"]
    terms = stripes["term"]
    counts = np.zeros((len(sources), len(terms)), np.int64)
    source_indices = pc.index_in(
        pc.list_flatten(stripes["sources"]), sources
    ).to_numpy()
    term_indices = pc.list_parent_indices(stripes["counts"]).to_numpy()
    counts[source_indices, term_indices] = pc.list_flatten(stripes["counts"]).to_numpy()

    sizes = source_totals["size"].to_numpy()
    prior = smoothing * source_totals["n_kept"][0].as_py()
    source_freqs = scaled_frequencies(counts + smoothing, sizes[:, None] + prior)
    lang_freqs = scaled_frequencies(counts.sum(axis=0) + smoothing, sizes.sum() + prior)

    findings = []
    for source_idx in range(len(sources))[
        block * SOURCES_PER_BLOCK : (block + 1) * SOURCES_PER_BLOCK
    ]:
        other_sources = np.delete(np.arange(len(sources)), source_idx)
        distances = np.abs(source_freqs - source_freqs[source_idx]).sum(axis=1)
        excess = np.where(
            counts[source_idx] > 0, source_freqs[source_idx] - lang_freqs, 0
        )
        top_terms = np.argsort(-excess, kind="stable")[
            : min(n_terms, np.count_nonzero(excess > 0))
        ]
        for part, items, values, indices in (
            ("pair", sources, distances, other_sources),
            ("term", terms, excess, top_terms),
        ):
            labels = [
                pa.repeat(label, len(indices))
                for label in (source_totals["lang"][0], sources[source_idx], part)
            ]
            findings.append(
                pa.table(
                    [*labels, items.take(indices), values[indices]],
                    FINDINGS_SCHEMA.split()[::2],
                )
            )
    return pa.concat_tables(findings)


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    n_terms: int = 50,
    cells_per_spill: int = CELLS_PER_SPILL,
    cells_per_shard: int = CELLS_PER_SHARD,
) -> DataFrame:
    """Compare the term distributions of the sources within each language of ``docs`` (lang, source, text).

    A term is a run of letters, with A-Z lowercased; every non-ASCII character counts as a letter. Each
    language's vocabulary is limited to terms found in at least ``min_documents`` of its documents. A term's
    relative frequency in a source or language is its count plus ``smoothing``, divided by the sum of all
    smoothed counts. It is stored as the integer 1 + floor(10**9 * frequency).

    Returns lang, source, part, item, value and rank. When part is ``pair``, the items are all other sources
    in the language, and the value is the L1 distance between their relative frequencies. When part is
    ``term``, the items are the ``n_terms`` terms whose relative frequency in the source most exceeds that
    in the language, and the value is the difference. Rows are ranked by descending value, with ties
    broken by the item's UTF-8 bytes.

    Nulls are treated as empty strings. Texts are never truncated, and duplicate rows are each counted. A
    source with no terms is still compared, and all distances are 0 if the vocabulary is empty. Other
    columns are ignored, and empty input gives an empty result. ``cells_per_spill`` and ``cells_per_shard``
    only limit memory use.
    """
    columns = ["lang", "source", "text"]
    docs = docs.select(
        [
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in columns
        ]
    )
    stripes = materialize_to_scratch(
        count_stripes(docs, min_documents, cells_per_spill), "term-stripes"
    )

    cells = stripes.select("lang", F.inline(F.arrays_zip("sources", "counts"))).toDF(
        "lang", "source", "n"
    )
    source_totals = materialize_to_scratch(
        docs.select("lang", "source")
        .unionByName(cells, allowMissingColumns=True)
        .groupBy("lang", "source")
        .agg(F.zeroifnull(F.sum("n")).alias("size")),
        "source-sizes",
    )
    n_sources = F.col("n_sources")
    vocab_size = F.col("n_kept")
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_shards = F.least(
        F.floor(vocab_size / MIN_TERMS_PER_SHARD) + 1, F.lit(n_partitions)
    )
    lang_blocks = materialize_to_scratch(
        source_totals.select("lang", "source")
        .unionByName(stripes.select("lang", "term"), allowMissingColumns=True)
        .groupBy("lang")
        .agg(F.count("source").alias("n_sources"), F.count("term").alias("n_kept"))
        .withColumn(
            "n_shards",
            F.greatest(F.ceil(vocab_size * n_sources / cells_per_shard), min_shards),
        )
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), F.ceil(n_sources / SOURCES_PER_BLOCK) - 1)),
        ),
        "language-blocks",
    )

    # Each task gets one shard of a language's terms, all its source totals, and a source block to report on.
    cogroup_keys = ["lang", "shard", "block"]
    lang_blocks = broadcast_if_small(lang_blocks)
    sharded_stripes = (
        stripes.join(lang_blocks, "lang")
        .withColumn("shard", F.pmod(F.xxhash64("term"), "n_shards"))
        .select(*cogroup_keys, "term", "sources", "counts")
    )
    replicated_totals = (
        source_totals.join(lang_blocks, "lang")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)))
        .select(
            [
                F.col(name).alias(name)
                for name in (*cogroup_keys, "source", "size", "n_kept")
            ]
        )
    )

    def compare_cogroup(
        key: tuple, shard_stripes: pa.Table, totals: pa.Table
    ) -> pa.Table:
        return compare_shard(key[2].as_py(), shard_stripes, totals, smoothing, n_terms)

    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        F.desc("value"), "item"
    )
    return (
        sharded_stripes.groupBy(cogroup_keys)
        .cogroup(replicated_totals.groupBy(cogroup_keys))
        .applyInArrow(compare_cogroup, FINDINGS_SCHEMA)
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter((F.col("part") == "pair") | (F.col("rank") <= n_terms))
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distance to the others in its language and its top 50 overrepresented terms."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
