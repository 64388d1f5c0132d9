"""Test importance resampling against a reference implementation that hashes every feature."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from closebell.llm import resampling
from tests.llm.corpus import make_df, generate_text, write_tables

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TARGET_DOCS = [
    (1, generate_text(900, 60)),
    (2, "Été 42, été; x_y"),
    (3, None),
    (1, generate_text(900, 60)),
]
DOCS = [(i, generate_text(i, 15 + i)) for i in range(60)]
DOCS += [(60 + i, generate_text(900, 60) + f" copy {i}") for i in range(6)]
DOCS += [
    (70, None),
    (71, ""),
    (72, " ... "),
    (73, "ÉTÉ"),
    (74, generate_text(5, 400) * 900),
    (None, generate_text(6, 30)),
]
DOCS += [DOCS[40], (41, "another text under a used id " * 5)]


def reference_resample(
    docs: list[tuple], target: list[tuple], max_words: int
) -> list[tuple]:
    def tokenize_words(text: str | None) -> list[str]:
        return WORD_PATTERN.findall((text or "").encode().lower().decode())

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize_words(text)
        ngrams = [
            words[i : i + n]
            for n in range(1, max_words + 1)
            for i in range(len(words) - n + 1)
        ]
        return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]

    source_counts, target_counts = (
        Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
        for rows in (docs, target)
    )
    totals = (source_counts.total() + 10_000, target_counts.total() + 10_000)
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((source_counts[b] + 1) * totals[1])
            )
        )
        for b in source_counts
    }

    rows = []
    for doc_id, text in docs:
        buckets = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        id_hash = int(
            sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append([doc_id, len(buckets), weight, score, None])
    eligible = [
        row for row, (_, text) in zip(rows, docs) if len(tokenize_words(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: len(eligible) // 10], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


def test_importance_resampling_matches_reference(spark, tmp_path):
    result = resampling.importance_resampling(
        spark, write_tables(tmp_path, documents=DOCS, benchmark=TARGET_DOCS)
    )

    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert sorted(map(tuple, result.collect()), key=str) == reference_resample(
        DOCS, TARGET_DOCS, 1
    )


@pytest.mark.parametrize(("max_words", "head_size"), [(2, 0), (2, 20_000), (3, 150)])
def test_result_is_independent_of_ngram_cache_size(spark, max_words, head_size):
    docs = make_df(spark, "documents", DOCS).repartition(3)
    target = make_df(spark, "benchmark", TARGET_DOCS)
    result = resampling.score_importance(
        docs, target, max_words, head_size=head_size
    ).drop("text_hash")
    assert sorted(map(tuple, result.collect()), key=str) == reference_resample(
        DOCS, TARGET_DOCS, max_words
    )


def test_ngram_cache_contains_most_frequent_unigrams_and_bigrams(spark):
    cache = resampling.build_ngram_cache(
        make_df(spark, "documents", [(1, "New York " * 9 + "once")]), 3, with_pairs=True
    )

    assert cache.words.to_pylist() == ["new", "york"]
    assert cache.pair_states.tolist() == [zlib.crc32(b"new york")]


def test_sample_favours_target_distribution_and_preserves_columns(spark):
    docs = make_df(spark, "documents", DOCS)
    scores = resampling.score_importance(
        docs, make_df(spark, "benchmark", TARGET_DOCS * 200)
    )
    sampled = resampling.filter_sampled(docs, scores)

    assert sampled.columns == docs.columns
    assert len({row.doc_id for row in sampled.collect()} & set(range(60, 66))) >= 4


@pytest.mark.parametrize("docs", [[], DOCS[:30]])
def test_handles_empty_target_or_corpus(spark, docs):
    result = resampling.score_importance(
        make_df(spark, "documents", docs), make_df(spark, "benchmark", [])
    )
    assert sorted(
        map(tuple, result.drop("text_hash").collect()), key=str
    ) == reference_resample(docs, [], 2)
