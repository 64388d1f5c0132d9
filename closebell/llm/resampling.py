"""Sample the documents most similar to a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. A document gets a higher importance weight when
its n-grams are more likely in the target than in the source corpus. Adding Gumbel noise and taking the
top scores yields a sample without replacement.

N-grams are bucketed by CRC-32, which can be computed incrementally: the hash of "new york" follows from
the hash of "new" and the remaining bytes. Hashes of frequent words and bigrams are therefore precomputed
and broadcast as a cache, and only cache misses are hashed directly. Both paths give identical buckets,
so the cache size (``head_size``) affects performance but never the result.
"""

import math
import zlib
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.partitioning import number_rows
from closebell.llm.words import NOT_ALPHANUMERIC, EncodedWords, iter_slices, split_words
from closebell.sources.folders import materialize_to_scratch

# When building the cache, an n-gram is counted only in batch slices where it reaches the minimum count.
# N-grams over the byte limit are never cached, which bounds the cache's memory use.
MIN_CACHED_NGRAM_COUNT = 4
MAX_CACHED_NGRAM_BYTES = 64


class NgramCache(NamedTuple):
    """Frequent words and bigrams with their CRC-32 states. Each bigram packs two word indices in an int64."""

    words: pa.Array
    word_states: np.ndarray
    pairs: np.ndarray
    pair_states: np.ndarray


def build_ngram_cache(docs: DataFrame, head_size: int, with_pairs: bool) -> NgramCache:
    """Precompute hashes for at most ``head_size`` of the corpus's most frequent words and bigrams."""

    def count_frequent_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_slice in (chunk for batch in batches for chunk in iter_slices(batch)):
            words = split_words(doc_slice["text"], NOT_ALPHANUMERIC)
            vocabulary = words.vocabulary.cast(pa.string())
            n = np.bincount(words.codes, minlength=len(vocabulary))
            yield pa.record_batch({"run": vocabulary, "n": n}).filter(
                n >= MIN_CACHED_NGRAM_COUNT
            )
            if with_pairs:
                bigrams = (words.codes[:-1] << 32 | words.codes[1:])[
                    np.diff(words.text_of) == 0
                ]
                bigrams, n = np.unique(bigrams, return_counts=True)
                bigrams = bigrams[n >= MIN_CACHED_NGRAM_COUNT]
                n = n[n >= MIN_CACHED_NGRAM_COUNT]
                bigram_words = vocabulary.take(bigrams >> 32), vocabulary.take(
                    bigrams & 0xFFFFFFFF
                )
                yield pa.record_batch(
                    {"run": pc.binary_join_element_wise(*bigram_words, " "), "n": n}
                )

    top_ngrams = (
        docs.select("text")
        .mapInArrow(count_frequent_ngrams, "run string, n long")
        .filter(F.octet_length("run") <= MAX_CACHED_NGRAM_BYTES)
        .groupBy("run")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "run")
        .limit(head_size)
        .toArrow()
    )
    ngrams = [ngram.split(" ") for ngram in top_ngrams["run"].to_pylist()]
    word_ids = {
        word: idx
        for idx, word in enumerate(sorted({word for ngram in ngrams for word in ngram}))
    }
    bigrams = sorted(
        (word_ids[ngram[0]] << 32 | word_ids[ngram[1]], " ".join(ngram))
        for ngram in ngrams
        if len(ngram) == 2
    )
    return NgramCache(
        pa.array(list(word_ids), pa.large_string()),
        np.array([zlib.crc32(word.encode()) for word in word_ids], np.int64),
        np.array([key for key, _ in bigrams], np.int64),
        np.array([zlib.crc32(ngram.encode()) for _, ngram in bigrams], np.int64),
    )


def hash_ngrams(
    words: EncodedWords, cache: NgramCache, max_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and CRC-32 hashes of all n-grams, for each n from 1 to ``max_words``."""
    vocabulary = words.vocabulary.cast(pa.large_binary())
    cache_idx = (
        pc.index_in(words.vocabulary, cache.words)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    is_cached = cache_idx >= 0
    word_hashes = np.empty(len(vocabulary), np.int64)
    word_hashes[is_cached] = cache.word_states[cache_idx[is_cached]]
    word_hashes[~is_cached] = [
        zlib.crc32(word) for word in vocabulary.filter(~is_cached).to_pylist()
    ]
    yield words.text_of, word_hashes[words.codes]

    # Encode each distinct n-gram as the id of its (n-1)-gram prefix plus its last word.
    end_idx, ngram_ids, hashes = np.arange(len(words.codes)), words.codes, word_hashes
    has_next_word = np.append(np.diff(words.text_of) == 0, False)
    for length in range(2, max_words + 1):
        can_extend = has_next_word[end_idx]
        end_idx = end_idx[can_extend] + 1
        ngrams, ngram_ids = np.unique(
            ngram_ids[can_extend] << 32 | words.codes[end_idx], return_inverse=True
        )
        prefix_ids = ngrams >> 32
        suffix_ids = ngrams & 0xFFFFFFFF
        hashes, is_cache_miss = hashes[prefix_ids], np.ones(len(ngrams), dtype=bool)
        if length == 2 and len(cache.pairs):
            bigrams = cache_idx[prefix_ids] << 32 | cache_idx[suffix_ids]
            bigram_idx = np.searchsorted(cache.pairs, bigrams).clip(
                max=len(cache.pairs) - 1
            )
            is_cache_miss = cache.pairs[bigram_idx] != bigrams
            hashes[~is_cache_miss] = cache.pair_states[bigram_idx[~is_cache_miss]]
        suffixes = vocabulary.take(suffix_ids[is_cache_miss]).to_pylist()
        hashes[is_cache_miss] = [
            zlib.crc32(b" " + suffix, crc)
            for suffix, crc in zip(suffixes, hashes[is_cache_miss].tolist())
        ]
        yield words.text_of[end_idx], hashes[ngram_ids]


def count_ngrams_by_bucket(
    texts: DataFrame, cache: Broadcast, max_words: int, n_buckets: int
) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task pre-aggregates to one total per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for text_slice in (chunk for batch in batches for chunk in iter_slices(batch)):
            words = split_words(text_slice["text"], NOT_ALPHANUMERIC)
            for _, hashes in hash_ngrams(words, NgramCache(*cache.value), max_words):
                totals += np.bincount(hashes % n_buckets, minlength=n_buckets)
        yield pa.record_batch({"bucket": np.arange(n_buckets), "n": totals}).filter(
            totals > 0
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-corpus log frequency ratio, add-one smoothed, in integer thousandths."""
    corpus_size, target_size = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (target_counts + 1.0) * corpus_size / ((corpus_counts + 1.0) * target_size)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Return standard Gumbel noise in integer thousandths, derived from the SHA-256 of the seed and id."""
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def score_importance(
    docs: DataFrame,
    target: DataFrame,
    max_words: int = 2,
    n_buckets: int = 10_000,
    sample_fraction: float = 0.1,
    min_words: int = 20,
    seed: int = 2024,
    head_size: int = 20_000,
) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) by similarity to ``target`` (text) and rank the sampled rows.

    A word is a sequence of letters and digits, with A to Z lower-cased; all non-ASCII characters count as
    letters. A text's features are its n-grams of up to ``max_words`` words. Returns doc_id, n_features,
    weight (the mean log ratio of its features' buckets, rounded down), score (weight plus noise), rank
    and text_hash (xxhash64, which distinguishes rows with the same id). Among rows with at least
    ``min_words`` words, the top ``sample_fraction`` by score get 1-based ranks, with ties broken by
    ascending id. All other ranks are null. The result does not depend on row order, partitioning or
    ``head_size``.

    Null or empty text has no features and a weight of 0. Texts are never truncated. Duplicate rows are
    counted and returned individually. A null id gets the noise of an empty string and sorts last in ties.
    Other columns are ignored. An empty target is treated as a uniform distribution, and an empty corpus
    gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # Broadcast a plain tuple so workers can deserialise it even if they only get this package inside tasks.
    cache = docs.sparkSession.sparkContext.broadcast(
        tuple(build_ngram_cache(docs, head_size, max_words > 1))
    )
    log_ratios = bucket_log_ratios(
        *(
            count_ngrams_by_bucket(df, cache, max_words, n_buckets)
            for df in (docs, target)
        )
    )

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_slice in (chunk for batch in batches for chunk in iter_slices(batch)):
            words = split_words(doc_slice["text"], NOT_ALPHANUMERIC)
            n_features, sums = np.zeros((2, len(doc_slice)), np.int64)
            for text_idx, hashes in hash_ngrams(
                words, NgramCache(*cache.value), max_words
            ):
                n_features += np.bincount(text_idx, minlength=len(sums))
                sums += np.bincount(
                    text_idx, log_ratios[hashes % n_buckets], len(sums)
                ).astype(np.int64)
            metrics = {
                "is_long": words.n_words >= min_words,
                "n_features": n_features,
                "weight": sums // np.maximum(n_features, 1),
            }
            yield pa.record_batch(
                {
                    "doc_id": doc_slice["doc_id"],
                    "text_hash": doc_slice["text_hash"],
                    **metrics,
                }
            )

    weighted = docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        compute_weights,
        "doc_id long, text_hash long, is_long boolean, n_features long, weight long",
    )
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    scored = materialize_to_scratch(
        weighted.withColumn("score", score), "importance-scores"
    )
    sample_size = math.floor(
        Fraction(str(sample_fraction)) * scored.filter(F.col("is_long")).count()
    )

    sort_keys = [
        F.desc("is_long"),
        F.desc("score"),
        F.asc_nulls_last("doc_id"),
        "text_hash",
    ]
    rank = F.when(
        F.col("is_long") & (F.col("position") <= sample_size), F.col("position")
    )
    return number_rows(scored, sort_keys).select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank"), "text_hash"
    )


def filter_sampled(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter to the rows sampled by ``score_importance``, preserving all columns.

    Rows with the same id and text are kept or dropped together.
    """
    sampled_keys = scores.filter(F.col("rank").isNotNull()).select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    join_key = F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )
    return docs.join(sampled_keys, join_key == sampled_keys["key"], "left_semi")


def importance_resampling(
    spark: SparkSession, data_dir: str, max_words: int = 1
) -> DataFrame:
    """Score every document by similarity to the benchmark texts and rank the sampled 10%."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return score_importance(docs, benchmark, max_words).drop("text_hash")
