"""Test the permutation index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from closebell.llm import neighbours
from tests.llm.corpus import make_df, write_tables


def test_footrule_distances_from_inverted_files_match_brute_force():
    rng = np.random.default_rng(0)
    permutations = np.array(
        [rng.permutation(30)[:8] for _ in range(50)], dtype=np.int16
    )
    ranks = np.full((50, 30), 8)
    np.put_along_axis(ranks, permutations, np.arange(8), axis=1)

    inverted_files = neighbours.build_inverted_files(permutations)

    expected = np.abs(ranks - ranks[7]).sum(axis=1)
    np.testing.assert_array_equal(
        neighbours.footrule_distances(inverted_files, permutations[7], 50), expected
    )
    for start, end in ((0, 1), (5, 20), (49, 50)):
        distances = neighbours.footrule_distances(
            inverted_files, permutations[7], end, start
        )
        np.testing.assert_array_equal(distances, expected[start:end])


def test_shard_search_is_limited_to_probed_cells():
    rng = np.random.default_rng(4)
    ids = rng.permutation(300)
    vectors = rng.integers(1, 4, (300, 3)).astype(float)
    permutations = np.array([rng.permutation(15)[:4] for _ in ids], dtype=np.int16)
    shard = pa.table(
        {"vec_id": ids, "vector": list(vectors), "permutation": list(permutations)}
    )
    # Cell 15 is empty. Small integer components produce many tied scores.
    probed_cells = [[3], [0, 14], [15], list(range(16))]
    bitmaps = [
        np.packbits(np.isin(np.arange(16), cells)).tobytes() for cells in probed_cells
    ]
    query_block = shard.slice(0, len(probed_cells)).append_column(
        "homes", pa.array(bitmaps)
    )

    result = neighbours.search_in_shard(shard, query_block, k=5, exact=True)

    expected = []
    for query_id, query, cells in zip(ids, vectors, probed_cells):
        rows = np.flatnonzero(np.isin(permutations[:, 0], cells) & (ids != query_id))
        top_k = sorted(rows, key=lambda row: (-vectors[row] @ query, ids[row]))[:5]
        expected += [(query_id, ids[row], vectors[row] @ query) for row in top_k]
    assert list(zip(*result.to_pydict().values())) == expected


@pytest.mark.parametrize("shape", ["uniform", "uneven_norms", "crowd", "copies"])
def test_recall_is_at_least_90_percent_and_scores_are_exact(spark, tmp_path, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 64))
    if shape in ("crowd", "copies"):
        vectors[::3] = vectors[0] + (shape == "crowd") * rng.normal(0, 0.01, (2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven_norms":
        vectors *= rng.lognormal(0, 0.4, (6000, 1))
    vectors = vectors.astype(np.float32).astype(np.float64)

    data_dir = write_tables(tmp_path, embeddings=list(enumerate(vectors.tolist())))
    result = (
        neighbours.nearest_neighbours(spark, data_dir)
        .orderBy("query_id", "rank")
        .toPandas()
    )

    scores = np.einsum("qd,nd->qn", vectors[::20], vectors)
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    ground_truth = np.argsort(-scores, kind="stable")[:, :20]
    ids = result.vec_id.to_numpy().reshape(300, 20)
    assert (
        np.mean(
            [
                len(set(actual) & set(expected)) / 20
                for actual, expected in zip(ids, ground_truth)
            ]
        )
        >= 0.9
    )
    assert result["rank"].tolist() == list(range(1, 21)) * 300
    assert (np.diff(result.score.to_numpy().reshape(300, 20)) <= 0).all()
    np.testing.assert_allclose(
        result.score, np.take_along_axis(scores, ids, axis=1).ravel(), rtol=1e-12
    )


@pytest.mark.parametrize(("exact", "least_recall"), [(False, 0.9), (True, 1.0)])
def test_multi_shard_recall_in_approximate_and_exact_modes(spark, exact, least_recall):
    vectors = (
        np.random.default_rng(2)
        .normal(size=(4000, 32))
        .astype(np.float32)
        .astype(np.float64)
    )
    embeddings = make_df(spark, "embeddings", list(enumerate(vectors.tolist())))
    index = neighbours.build_index(embeddings, *((8, 2) if exact else ()))

    result = neighbours.search(
        index, embeddings.where("vec_id < 100"), shard_size=900, exact=exact
    ).collect()

    scores = vectors[:100] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query, int(vec_id))
        for query in range(100)
        for vec_id in np.argsort(-scores[query])[:20]
    }
    assert len(
        {(row.query_id, row.vec_id) for row in result} & ground_truth
    ) >= least_recall * len(ground_truth)


def make_clustered_vectors(n_vectors: int) -> np.ndarray:
    """Generate unit vectors in 40 clusters, with a third of the vectors in the first cluster."""
    rng = np.random.default_rng(3)
    clusters = np.where(np.arange(n_vectors) % 3, rng.integers(1, 40, n_vectors), 0)
    vectors = rng.normal(size=(40, 16))[clusters] + rng.normal(0, 0.2, (n_vectors, 16))
    return (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(np.float64)
    )


def test_routing_prunes_shards_and_scan_fraction_shrinks_as_index_grows(spark):
    scan_fractions = []
    for n_vectors in (1000, 8000):
        vectors = make_clustered_vectors(n_vectors)
        embeddings = make_df(spark, "embeddings", list(enumerate(vectors.tolist())))
        index = neighbours.build_index(embeddings)
        queries = embeddings.where("vec_id < 300")
        valid_queries = neighbours.filter_valid_vectors(queries)
        limits = neighbours.fit_probe_limits(index, valid_queries, 20, 0.98, 100)
        routes = neighbours.route_queries(
            index, valid_queries, 20, limits, 250
        ).toPandas()
        scan_fractions.append(routes.n_candidates.mean() / n_vectors)
    assert scan_fractions[1] < scan_fractions[0] / 2 and scan_fractions[1] < 0.1
    assert routes.shards.map(len).mean() < 32 / 2

    entries = index.entries.withColumn(
        "shard", neighbours.entry_shard_id(index, 250)
    ).toPandas()
    cell_ids = entries.permutation.str[0].to_numpy(int)
    for route in routes.itertuples():
        is_candidate = (
            np.unpackbits(np.frombuffer(route.homes, np.uint8))[cell_ids] == 1
        )
        assert is_candidate.sum() == route.n_candidates
        assert set(entries.shard[is_candidate]) <= set(route.shards)
        assert len(set(route.shards)) == len(route.shards)

    result = neighbours.search(index, queries, shard_size=250, n_trials=100).collect()
    scores = vectors[:300] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query, int(vec_id))
        for query in range(300)
        for vec_id in np.argsort(-scores[query])[:20]
    }
    assert len(
        {(row.query_id, row.vec_id) for row in result} & ground_truth
    ) >= 0.9 * len(ground_truth)


def test_oversized_cell_is_split_across_shards(spark):
    embeddings = make_df(spark, "embeddings", [(i, [1.0, 2.0]) for i in range(1000)])
    index = neighbours.build_index(embeddings)
    sizes = (
        index.entries.groupBy(neighbours.entry_shard_id(index, 100))
        .count()
        .toPandas()["count"]
    )
    assert (
        index.home_sizes.tolist() == [1000] and len(sizes) == 10 and sizes.max() < 150
    )


def test_vectors_of_different_dimensions_are_searched_separately(spark, tmp_path):
    rows = [(i, [1.0 + i] * (2 if i < 29 else 3)) for i in range(70)]
    result = neighbours.nearest_neighbours(
        spark, write_tables(tmp_path, embeddings=rows), k=1
    ).collect()
    assert sorted((row.query_id, row.vec_id) for row in result) == [
        (0, 28),
        (20, 28),
        (40, 69),
        (60, 69),
    ]

    embeddings = make_df(spark, "embeddings", rows)
    with pytest.raises(ValueError, match="cannot share an index"):
        neighbours.build_index(embeddings)
    with pytest.raises(ValueError, match="only queries of length 2"):
        neighbours.search(
            neighbours.build_index(embeddings.where("vec_id < 29")), embeddings
        )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [(0, [1.0, 0.0]), (9, [2.0, 1.0]), (9, [2.0, 1.0]), (5, [2.0, -1.0])]
    valid_rows += [(7, [-3.0, 0.0]), (7, [-4.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 9.0],
        [math.nan, 9.0],
        [9.0, -math.inf],
    ]
    embeddings = make_df(
        spark,
        "embeddings",
        [*valid_rows, *enumerate(invalid_vectors, 20), (None, [9.0, 9.0])],
    )

    result = neighbours.search(
        neighbours.build_index(embeddings), embeddings, shard_size=2
    ).collect()

    assert sorted(row.query_id for row in result) == sorted([0, 5, 7, 9] * 3)
    assert sorted(row[1:] for row in result if row.query_id == 0) == [
        (1, 5, 2.0),
        (2, 9, 2.0),
        (3, 7, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, rows):
    assert (
        neighbours.nearest_neighbours(
            spark, write_tables(tmp_path, embeddings=rows)
        ).collect()
        == []
    )
