"""Test mixing sources to target weights."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.llm import mixing
from tests.llm.corpus import make_df, write_tables


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, sum(sizes.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = [
            source
            for source, allocation in allocations.items()
            if allocation > 3 * sizes[source]
        ]
        if not capped:
            return targets | allocations
        for source in capped:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del weights[source]


def test_each_source_is_within_half_a_document_of_target(spark, tmp_path):
    rng = random.Random(1)
    counts = {
        "": 300,
        "B": 3000,
        "a": 200,
        "b": 5,
        "z": 400,
        "￮": 120,
        "😀": 700,
        None: 500,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, "w " * rng.randint(1, 60), source) for i, source in enumerate(sources)]
    rows += [
        (-1, None, "a"),
        (-2, "", "void"),
        (-3, "a\xa0b\tc\x0bd\r\n", "a"),
        (None, "x " * 9000, "B"),
    ]
    data_dir = write_tables(tmp_path, documents=rows)

    plan = mixing.source_mix(spark, data_dir).collect()

    sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows}
    totals = Counter()
    for doc_id, _, source in rows:
        totals[source] += sizes[doc_id]
    targets = reference_targets(totals)
    assert targets["b"] == 3 * totals["b"]
    assert len(plan) == len(rows)
    assert {row.doc_id: row.size for row in plan} == sizes
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in plan
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {totals[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_sampling_is_unbiased_by_length_and_independent_of_partitioning(spark):
    docs = make_df(
        spark, "documents", [(i, "w " * (1, 5, 40)[i % 3], "s") for i in range(9000)]
    )
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")

    baseline, repartitioned, reseeded = (
        mixing.plan_mix(df, weights, budget_share=1.3, fan_in=10, seed=seed)
        .orderBy("doc_id")
        .toPandas()
        for df, seed in (
            (docs, 0),
            (docs.orderBy(F.desc("doc_id")).repartition(5), 0),
            (docs, 1),
        )
    )

    assert set(baseline.copies) == {1, 2}
    np.testing.assert_allclose(baseline.groupby("size").copies.mean(), 1.3, atol=0.03)
    assert baseline.equals(repartitioned)
    assert not baseline.equals(reseeded)


def test_null_id_and_duplicate_rows_are_rounded_individually(spark, monkeypatch):
    monkeypatch.setattr(mixing, "REPEATS_PER_RUN", 70)
    rows = [(None, f"five words in row {i}", "a") for i in range(500)] + [
        (7, "one and the same row", "b")
    ] * 500
    docs = make_df(spark, "documents", rows)
    weights = spark.createDataFrame(
        [("a", 3.0), ("b", 5.0)], "source string, weight double"
    )

    plan = mixing.plan_mix(docs, weights)

    assert plan.count() == 1000
    assert dict(plan.groupBy("source").agg(F.sum("taken")).collect()) == {
        "a": 1875,
        "b": 3125,
    }
    assert dict(
        mixing.mix_documents(docs, plan).groupBy("source").count().collect()
    ) == {"a": 375, "b": 625}


def test_pivotal_sampling_matches_sequential_reference(spark):
    rng = random.Random(4)
    sizes = [rng.randint(1, 50) for _ in range(60)]
    units = [
        (i, size, size * rng.random(), rng.random()) for i, size in enumerate(sizes)
    ]

    masses = [unit[2] for unit in units]
    residual_idx = 0
    for idx, size, mass, draw in units[1:]:
        total_mass = masses[residual_idx] + mass
        upper = min(sizes[residual_idx], total_mass)
        lower = max(total_mass - size, 0.0)
        masses[residual_idx] = (
            upper if draw * (upper - lower) < masses[residual_idx] - lower else lower
        )
        masses[idx] = total_mass - masses[residual_idx]
        if min(masses[residual_idx], sizes[residual_idx] - masses[residual_idx]) < 1e-9:
            residual_idx = idx

    schema = "entrants array<struct<row: int, size: long, mass: double, draw: double>>"
    units_col = F.col("entrants")
    initial_state = F.struct(
        units_col[0].alias("residual"), F.slice(units_col, 1, 0).alias("decided")
    )
    (result,) = (
        spark.createDataFrame([(units,)], schema)
        .select(F.aggregate(F.slice(units_col, 2, 60), initial_state, mixing.duel))
        .first()
    )
    assert result.residual.row == residual_idx
    assert [
        unit.mass for unit in sorted([result.residual, *result.decided])
    ] == pytest.approx(masses)


def test_mix_replicates_full_rows_and_drops_unweighted_sources(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c d", None),
        (2, "e " * 10, "off"),
        (3, "f g", "nan"),
    ]
    docs = make_df(spark, "documents", rows)
    weight_rows = [(None, 1.0), (None, None), ("nan", float("nan"))]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")

    mixed = mixing.mix_documents(docs, mixing.plan_mix(docs, weights))

    assert mixed.columns == docs.columns
    assert Counter(row[:3] for row in mixed.collect()) == {
        (1, "a b", None): 6,
        (None, "c d", None): 3,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, "s"), (2, " ", None)]])
def test_samples_nothing_from_corpus_without_words(spark, tmp_path, rows):
    plan = mixing.source_mix(spark, write_tables(tmp_path, documents=rows)).collect()
    assert [row[1:5] for row in plan] == [(0, 0, 0.0, 0)] * len(rows)
