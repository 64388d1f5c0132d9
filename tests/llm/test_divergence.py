"""Test the source divergence audit against an integer-arithmetic reference implementation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from closebell.llm import divergence
from tests.llm.corpus import make_df, words, write_tables

TERM_PATTERN = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def reference_audit(rows: list[tuple], min_documents: int, n_terms: int) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, source, lang in rows:
        terms = [
            term.encode().lower().decode() for term in TERM_PATTERN.findall(text or "")
        ]
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    result = []
    for lang, sources in term_counts.items():
        vocab = [
            term for term, n_docs in doc_freqs[lang].items() if n_docs >= min_documents
        ]

        def smooth_frequencies(
            counts: Counter, vocab: list[str] = vocab
        ) -> dict[str, int]:
            total = sum(counts[term] + 5 for term in vocab)
            return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}

        overall = smooth_frequencies(sum(sources.values(), Counter()))
        by_source = {
            source: smooth_frequencies(counts) for source, counts in sources.items()
        }
        for source, p in by_source.items():
            distances = {
                other: sum(abs(p[t] - q[t]) for t in vocab)
                for other, q in by_source.items()
                if other != source
            }
            terms = {
                t: p[t] - overall[t]
                for t in vocab
                if sources[source][t] and p[t] > overall[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, n_terms),
            ):
                ranked = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                result += [
                    (lang, source, part, item, values[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(result)


def make_corpus() -> list[tuple]:
    rng = random.Random(3)
    vocabulary = [
        *words(1, 150),
        "ÉTÉ",
        "été",
        "Été",
        "x9y",
        "a_b",
        "😀",
        "￮",
        "no break",
    ]
    rows = [
        (
            i,
            " ".join(rng.choices(vocabulary[i % 5 * 9 :], k=40)).title(),
            f"s{i % 5}",
            ["en", "fr"][i % 3 > 0],
        )
        for i in range(240)
    ]
    edge_cases = [
        (None, None, None, None),
        (1, "", "silent", "en"),
        (2, "12 -- 34", None, "fr"),
        (3, "few", "a", "xx"),
    ]
    edge_cases += [
        (4, "few more", "b", "xx"),
        (5, " ".join(vocabulary * 3000), "long", "en"),
        (6, "ÉTÉ", "", "fr"),
    ]
    return rows + rows[:7] + edge_cases


def test_source_divergence_matches_reference(spark, tmp_path):
    result = divergence.source_divergence(
        spark, write_tables(tmp_path, documents=make_corpus())
    )

    assert result.dtypes[3:] == [
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    assert sorted(map(tuple, result.collect())) == reference_audit(
        make_corpus(), 30, 50
    )


def test_result_is_independent_of_spills_shards_and_partitions(spark):
    docs = make_df(spark, "documents", make_corpus()).repartition(7)
    original_batch_size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        result = divergence.audit_sources(
            docs, 2, n_terms=3, cells_per_spill=100, cells_per_shard=200
        ).collect()
    finally:
        spark.conf.set(
            "spark.sql.execution.arrow.maxRecordsPerBatch", original_batch_size
        )

    assert sorted(map(tuple, result)) == reference_audit(make_corpus(), 2, 3)


def test_compares_all_sources_across_blocks(spark):
    rows = [
        (i, "a b " * (i % 7) + "c", f"s{i}", "en")
        for i in range(divergence.SOURCES_PER_BLOCK + 9)
    ]
    result = divergence.audit_sources(make_df(spark, "documents", rows)).collect()
    assert sorted(map(tuple, result)) == reference_audit(rows, 30, 50)


@pytest.mark.parametrize("rows", [[], [(1, None, "a", "en")]])
def test_empty_or_null_input_returns_no_rows(spark, rows):
    assert divergence.audit_sources(make_df(spark, "documents", rows)).count() == 0


def test_scaled_frequencies_are_exact_when_products_exceed_int64():
    counts = [0, 1, 3 * 10**14 + 7, 9 * 10**14 - 1]
    total = 9 * 10**14
    assert divergence.scaled_frequencies(np.array(counts), total).tolist() == [
        1 + 10**9 * n // total for n in counts
    ]
