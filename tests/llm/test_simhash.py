"""Test SimHash fingerprints against per-bit majority votes, and Hamming search against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from closebell.llm import decontamination, simhash


@pytest.mark.parametrize("most", [7, 127, 255, 100_000])
def test_packed_counters_match_per_bit_majority(spark, most):
    rng = random.Random(1)
    bags = [
        [rng.getrandbits(64) - 2**63 for _ in range(size)] for size in range(1, 8)
    ] + [[-1] * 7]
    # Cover full counters and ties, where a carry would overflow into the adjacent counter.
    max_count = min(most, 255)
    bags += [
        [-1] * max_count,
        [0] * max_count,
        [-1, 0] * (max_count // 2),
        [-1, 0] * (max_count // 2) + [-1],
    ]
    rows = [(bag_id, shingle) for bag_id, bag in enumerate(bags) for shingle in bag]
    counters = simhash.PackedBitCounters(most)

    sum_exprs = [
        F.sum(increment).alias(name)
        for name, increment in counters.cast("shingle").items()
    ]
    aggregated = (
        spark.createDataFrame(rows, "bag int, shingle long")
        .groupBy("bag")
        .agg(*sum_exprs)
    )

    assert dict(aggregated.select("bag", counters.fingerprint()).collect()) == {
        bag_id: sum(
            1 << bit
            for bit in range(60)
            if 2 * sum(shingle >> bit & 1 for shingle in bag) > len(bag)
        )
        for bag_id, bag in enumerate(bags)
    }


@pytest.mark.parametrize("radius", [2, 24])
def test_join_within_radius_matches_brute_force(spark, radius):
    rng = random.Random(radius)
    indexed = [(i, i % 2, rng.getrandbits(60)) for i in range(40)]
    # Bit flips distributed evenly across blocks are the worst case for the search.
    positions = [block * 12 + bit for bit in range(12) for block in range(5)]
    flips = [
        positions[:radius],
        positions[-radius:],
        positions[: radius + 1],
        rng.sample(positions, radius),
        [],
    ]
    perturbed = [
        (kind, bits ^ sum(1 << bit for bit in flip))
        for _, kind, bits in indexed
        for flip in flips
    ]
    queries = [
        (i, *row)
        for i, row in enumerate([*perturbed, perturbed[0], (None, 1), (1, None)])
    ]

    pairs = simhash.join_within_radius(
        spark.createDataFrame(queries, "query int, kind int, fingerprint long"),
        spark.createDataFrame(indexed, "item int, kind int, fingerprint long"),
        ["kind"],
        radius,
    )

    assert sorted(map(tuple, pairs.select("query", "item").collect())) == [
        (query, item)
        for query, query_kind, query_bits in queries[:-2]
        for item, kind, bits in indexed
        if kind == query_kind and (bits ^ query_bits).bit_count() <= radius
    ]


def test_default_radius_decreases_as_threshold_increases():
    radii = [
        decontamination.default_radius(threshold) for threshold in (0.2, 0.5, 0.8, 1.0)
    ]
    assert radii == sorted(set(radii), reverse=True)
    assert radii[1::2] == [24, 0]
