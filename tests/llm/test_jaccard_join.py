"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from closebell.functions import partitioning
from closebell.llm import jaccard_join
from tests.llm.corpus import make_df, words, write_tables


def get_shingles(text: str | None, size: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, len(tokens) > 0))
    )


def reference_similar_pairs(
    rows: list[tuple], size: int, threshold: str
) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text, size)) for doc_id, text in rows]
    return [
        (left, right)
        for (left, a), (right, b) in combinations(shingle_sets, 2)
        if a and len(a & b) >= Fraction(threshold) * len(a | b)
    ]


def reference_components(rows: list[tuple], size: int, threshold: str) -> list[tuple]:
    roots = {doc_id: doc_id for doc_id, _ in rows}
    pairs = reference_similar_pairs(rows, size, threshold)
    prev_roots = None
    while roots != prev_roots:
        prev_roots = dict(roots)
        for left, right in pairs:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return sorted(
        (doc_id, len(get_shingles(text, size)), roots[doc_id]) for doc_id, text in rows
    )


def make_corpus() -> list[tuple]:
    """Build near-threshold duplicates, sliding windows, shared passages and texts with a 3-word vocabulary."""
    rng, texts = random.Random(5), []
    for i in range(90):
        variant = words(1, 150)
        for position in rng.sample(range(150), i % 5):
            variant[position] = rng.choice(["x", "y", f"edit{i}"])
        texts.append(variant)
    texts += [words(2, 400)[start : start + 100] for start in range(0, 120, 4)]
    texts += [words(3, 100) + words(100 + i, i) for i in range(25)]
    texts += [rng.choices("abc", k=rng.randint(1, 45)) for _ in range(80)]
    texts += [words(200 + i, 50) for i in range(10)]
    ids = rng.sample(range(-50, 1000), len(texts))
    return [(doc_id, " ".join(text)) for doc_id, text in zip(ids, texts)]


def test_jaccard_components_match_brute_force(spark, tmp_path):
    tokens = [f"w{i}" for i in range(12)]
    edge_cases = [
        None,
        "",
        " \t\n",
        None,
        "One",
        "one\r\n",
        "one two",
        "ONE  TWO",
        "É",
        "é",
        "a b",
        "a b",
    ]
    edge_cases += [" ".join(tokens), " ".join(tokens[:-1]), " ".join(tokens[1:-1])]
    edge_cases += [
        " ".join(words(7, 60_000)),
        " ".join(words(7, 57_000)),
        " ".join(words(7, 50_000)),
    ]
    rows = make_corpus() + list(enumerate(edge_cases, 2000))
    rows += [rows[0], (2000, "one two")]

    result = jaccard_join.jaccard_components(
        spark, write_tables(tmp_path, documents=[*rows, (None, "one")])
    )

    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert sorted(map(tuple, result.collect())) == reference_components(rows, 3, "0.9")


@pytest.mark.parametrize(("size", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_small_blocks_chunks_and_salt_buckets_preserve_components(
    spark, monkeypatch, size, threshold
):
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_SALT", 7)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 0 if size == 3 else 1_000)
    docs = make_df(spark, "documents", make_corpus())
    join = jaccard_join.join_similar(
        docs, size, float(threshold), block_size=1_200, chunk_bytes=9_000
    )

    roots = dict(join.components.collect())
    result = [
        (row.doc_id, row.n_shingles, roots.get(row.doc_id, row.doc_id))
        for row in join.members.collect()
    ]
    assert sorted(result) == reference_components(make_corpus(), size, threshold)


def test_all_links_returns_every_similar_pair_of_distinct_sets(spark):
    rows = make_corpus()
    join = jaccard_join.join_similar(
        make_df(spark, "documents", rows), 3, 0.85, all_links=True, block_size=4_000
    )

    pairs = reference_similar_pairs(rows, 3, "0.85")
    set_ids = dict(join.members.select("doc_id", "set_id").collect())
    expected = {
        frozenset((set_ids[left], set_ids[right]))
        for left, right in pairs
        if set_ids[left] != set_ids[right]
    }
    links = join.links.collect()
    assert (
        len(links) == len(expected)
        and {frozenset(link[:2]) for link in links} == expected
    )
    assert min(link.jaccard for link in links) >= 0.85
    n_links = {doc_id: sum(doc_id in pair for pair in pairs) for doc_id, _ in rows}
    assert dict(jaccard_join.count_links(join).collect()) == n_links


def test_link_count_is_linear_for_large_near_duplicate_cluster(spark):
    base = words(9, 300)
    rows = [
        (i, " ".join([*base[: i % 300], f"edit{i}", *base[i % 300 + 1 :]]))
        for i in range(3_000)
    ]
    join = jaccard_join.join_similar(make_df(spark, "documents", rows), 3, 0.9)

    assert {row.root for row in join.components.collect()} == {
        0
    } and join.components.count() == 2_999
    assert join.links.count() < 2 * len(rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jaccard_join.jaccard_components(
            spark, write_tables(tmp_path, documents=[])
        ).count()
        == 0
    )
