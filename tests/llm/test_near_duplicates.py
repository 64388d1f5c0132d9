"""Test near-duplicate classes against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.llm import near_duplicates
from tests.llm.corpus import make_df, generate_text, words, write_tables


def count_shingles(text: str) -> Counter:
    tokens = text.lower().split()
    return Counter(zip(*(tokens[offset:] for offset in range(5))))


def similarity(left: Counter, right: Counter) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


@pytest.mark.parametrize(
    "left, right",
    [
        (generate_text(0, 12), generate_text(0, 20)),
        (generate_text(0, 3000), generate_text(0, 30_000)),
        (
            (generate_text(1, 10) + " ") * 9 + generate_text(2, 20),
            (generate_text(1, 10) + " ") * 3 + generate_text(2, 20),
        ),
    ],
    ids=["short", "long", "weighted"],
)
def test_minhash_match_rate_approximates_weighted_jaccard(left, right):
    left_sig, right_sig = (
        near_duplicates.dart_minhash_signature(
            near_duplicates.hash_shingle_occurrences(text, 5), 4000
        )
        for text in (left, right)
    )
    assert np.mean(left_sig == right_sig) == pytest.approx(
        similarity(count_shingles(left), count_shingles(right)), abs=0.03
    )


@pytest.mark.parametrize(
    "block_shingles, max_broadcast_rows", [(250_000, 10**6), (6_000, 0)]
)
def test_classes_match_connected_components_of_similar_pairs(
    spark, monkeypatch, block_shingles, max_broadcast_rows
):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(3)

    def apply_edits(original: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(original)), n_edits)
        return [
            f"edit{rng.random()}" if i in positions else word
            for i, word in enumerate(original)
        ]

    cluster = [apply_edits(words(0, 150), rng.randint(1, 4)) for _ in range(90)]
    chain = [words(1, 100)]
    for _ in range(40):
        chain.append(apply_edits(chain[-1], 2))
    boilerplate = [words(2, 100) + words(seed, 5 + seed % 30) for seed in range(10, 70)]
    boundary_cases = [words(3, 44), words(3, 54), words(4, 44), words(4, 55)]
    texts = cluster + chain + boilerplate + boundary_cases + [chain[9]] * 60
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))

    result = near_duplicates.find_duplicates(
        make_df(spark, "documents", rows), block_shingles=block_shingles
    )

    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in rows}
    classes = {doc_id: {doc_id} for doc_id in shingle_counts}
    for left, right in combinations(shingle_counts, 2):
        if similarity(shingle_counts[left], shingle_counts[right]) >= 0.8:
            merged = classes[left] | classes[right]
            classes |= dict.fromkeys(merged, merged)
    expected = [
        (doc_id, min(members))
        for doc_id, members in classes.items()
        if doc_id != min(members)
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_prunes_candidates_that_only_share_boilerplate(spark):
    suffix_lengths = {1: 40, 2: 40, 3: 20, 4: 20, 5: 5}
    rows = [
        (doc_id, " ".join(words(0, 104) + words(doc_id, size)))
        for doc_id, size in suffix_lengths.items()
    ]
    docs = make_df(spark, "documents", rows).select("doc_id", "text")

    candidates = near_duplicates.prune_candidates(
        docs, docs.select("doc_id", docs.doc_id.alias("root")), 5, 0.8
    )

    assert {row.doc_id: row.weak for row in candidates.collect()} == {
        3: True,
        4: True,
        5: False,
    }


@pytest.mark.parametrize("weak", [False, True], ids=["one_class", "weak"])
def test_same_class_or_weak_group_is_tiled_only_against_other_documents(spark, weak):
    in_group = F.col("id") < 2000
    members = spark.range(2003).select(
        F.col("id").alias("doc_id"),
        F.lit(1).alias("bucket"),
        F.lit(1).alias("charge"),
        F.when(in_group & F.lit(not weak), 0).otherwise(F.col("id")).alias("root"),
        (in_group & F.lit(weak)).alias("weak"),
    )

    tiles = [
        row.doc_ids
        for row in near_duplicates.build_cross_class_tiles(members, 50).collect()
    ]

    assert len(tiles) == 40
    assert max(map(len, tiles)) < 100
    assert all(tile[-3:] == [2000, 2001, 2002] for tile in tiles)
    assert sorted(doc_id for tile in tiles for doc_id in tile[:-3]) == list(range(2000))


def test_handles_edge_case_rows(spark, tmp_path):
    long_text = generate_text(0, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\nWORDS"),
        (6, "Two other words"),
        (6, "Two other words"),
        (7, long_text),
        (8, "A new start. " + long_text),
        (9, generate_text(0, 1000) + generate_text(1, 299_000)),
        (None, "Two words"),
        (None, "Two words"),
    ]
    docs = make_df(spark, "documents", rows)

    classes = near_duplicates.near_duplicate_classes(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    duplicates = spark.createDataFrame(
        [row[:2] for row in classes if row.is_duplicate], "doc_id long, class_id long"
    )
    deduplicated = near_duplicates.drop_duplicates(docs, duplicates)

    class_ids = [1, 1, 1, 4, 4, 6, 6, 7, 7, 9, None, None]
    assert Counter(row[:2] for row in classes) == Counter(
        zip([row[0] for row in rows], class_ids)
    )
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 4, 6, 7, 9, None, None]
    )


def test_detects_near_duplicates_in_text_without_spaces(spark):
    # Sequential code points, not meaningful text.
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 2_000)))
    docs = make_df(
        spark, "documents", [(1, text), (2, text[:-1] + "あ"), (3, text[::-1])]
    )
    assert list(map(tuple, near_duplicates.find_duplicates(docs).collect())) == [(2, 1)]


def test_deduplication_by_id_is_independent_of_row_order(spark):
    rows = [(1, "text", source) for source in "cab"] + [
        (2, "z", "a"),
        (2, "y", "b"),
        (3, "gone", "a"),
    ]
    duplicates = spark.createDataFrame([(3, 1)], "doc_id long, class_id long")
    for input_rows in (rows, rows[::-1]):
        deduplicated = near_duplicates.drop_duplicates(
            make_df(spark, "documents", input_rows), duplicates
        )
        assert sorted(row[:3] for row in deduplicated.collect()) == [
            (1, "text", "a"),
            (2, "y", "b"),
        ]


def test_empty_input_returns_no_classes(spark, tmp_path):
    assert (
        near_duplicates.near_duplicate_classes(
            spark, write_tables(tmp_path, documents=[])
        ).collect()
        == []
    )
