"""Test the line-level quality classifier."""

from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from closebell.llm import quality
from tests.llm.corpus import make_df, generate_text, words, write_tables


def generate_corrupted_text(seed: int, n_words: int) -> str:
    """Generate text with one of four corruption patterns, selected by the seed."""
    tokens = words(seed, n_words)
    lines = [tokens[start : start + 30] for start in range(0, n_words, 30)]
    corrupt = [
        lambda line: " ".join(word + "###" for word in line),
        lambda line: "!! ".join(line).upper(),
        lambda line: " | ".join(line),
        lambda line: " ".join(line[:1] * len(line)),
    ][seed % 4]
    return "\n".join(map(corrupt, lines))


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    """Build a labelled corpus with every fifth document corrupted; half of those have a clean first line."""
    documents = [
        (
            (i, generate_text(i, 40 + i % 200))
            if i % 5
            else (
                i,
                (generate_text(i, 10) + "\n") * (i % 10 == 0)
                + generate_corrupted_text(i // 10, 120),
            )
        )
        for i in range(600)
    ]
    return documents, [(i, int(i % 5 > 0)) for i in range(600)]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 4))
    model = quality.LineModel(rng.normal(size=(4, 3)) / 2, 1.3)
    chains = [range(0, 5), range(5, 6), range(6, 9)]

    expected = []
    for lines in chains:
        emissions = [
            sum(
                features[line + offset] @ model.weights[:, offset + 1]
                for offset in (-1, 0, 1)
                if line + offset in lines
            )
            for line in lines
        ]
        labels = np.array(list(product([0, 1], repeat=len(lines))))
        potentials = np.exp(
            labels @ emissions
            + model.coupling * (labels[:, 1:] == labels[:, :-1]).sum(axis=1)
        )
        expected += list(potentials @ labels / potentials.sum())

    is_chain_start = np.isin(np.arange(9), [lines[0] for lines in chains])
    np.testing.assert_allclose(
        quality.sigmoid(sum(quality.forward_backward(model, features, is_chain_start))),
        expected,
    )


@pytest.mark.parametrize(
    "coupling, strength", [(1.3, 2.0), (12.0, 0.01), (-3.0, 1.0), (2.0, 0.0)]
)
def test_message_passing_on_long_chains_matches_sequential_reference(
    coupling, strength
):
    emissions = strength * np.random.default_rng(2).normal(size=5000)
    is_chain_start = np.isin(np.arange(5000), [0, 511, 512, 1025, 4999])

    expected = np.zeros(5000)
    for line in np.flatnonzero(~is_chain_start):
        belief = emissions[line - 1] + expected[line - 1]
        expected[line] = np.logaddexp(belief + coupling, 0) - np.logaddexp(
            belief, coupling
        )

    np.testing.assert_array_equal(
        quality.pass_messages(emissions, coupling, is_chain_start), expected
    )


def test_fit_crf_recovers_true_parameters():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8000, 3))
    emissions = 1.0 * features + 0.5 * np.pad(features[:, :-1], [(0, 0), (1, 0)])
    labels = np.array(list(product([0, 1], repeat=3)))
    scores = emissions @ labels.T + 0.8 * (labels[:, 1:] == labels[:, :-1]).sum(axis=1)
    sampled_labels = labels[np.argmax(scores + rng.gumbel(size=scores.shape), axis=1)]

    model = quality.fit_crf(
        features.reshape(-1, 1),
        sampled_labels.ravel() == 1,
        np.arange(24000) % 3 == 0,
        0.1,
    )

    np.testing.assert_allclose(
        [*model.weights[0], model.coupling], [0.5, 1.0, 0.0, 0.8], atol=0.06
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    documents, labels = make_labelled_corpus()
    held_out = {doc_id for doc_id, _ in labels if crc32(str(doc_id).encode()) % 3 == 1}
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label) for doc_id, label in labels
    ]

    result, flipped_result = (
        quality.document_quality(
            spark, write_tables(tmp_path / name, documents=documents, labels=rows)
        ).collect()
        for name, rows in (("true", labels), ("misleading", flipped_labels))
    )

    assert result == flipped_result
    assert {row.doc_id for row in result if row.held_out} == held_out
    assert (
        np.mean(
            [
                row.predicted == dict(labels)[row.doc_id]
                for row in result
                if row.held_out
            ]
        )
        >= 0.99
    )


def test_score_is_clean_fraction_of_full_text(spark):
    documents, labels = make_labelled_corpus()
    edge_case_labels = [(None, 0), (1, None), (2, 1), (9999, 0)]
    model = quality.train_line_model(
        make_df(
            spark, "documents", documents + documents[:9] + [(None, "x"), (3, None)]
        ),
        make_df(spark, "labels", labels + edge_case_labels),
        max_documents=400,
    )
    clean = generate_text(7000, 30_000)
    corrupted = generate_corrupted_text(7002, 60_000)
    rows = [(1, f"{clean}\n{corrupted}"), (None, clean), (None, clean)]
    rows += [(2, None), (3, ""), (4, " \n\n"), (5, "x" * 10**6)]
    docs = make_df(spark, "documents", rows)

    scores = [
        row[0] for row in docs.select(quality.quality_score("text", model)).collect()
    ]
    filtered = quality.drop_low_quality(docs, model)

    assert scores[0] == pytest.approx(
        len(clean) / (len(clean) + len(corrupted)), abs=0.02
    )
    assert scores[1] == scores[2] > 0.99
    assert scores[3] == scores[4]
    assert all(0 <= score <= 1 for score in scores)
    assert filtered.columns == docs.columns
    assert [row[:2] for row in filtered.collect()] == [
        row for row, score in zip(rows, scores) if score >= 0.5
    ]


@pytest.mark.parametrize("rows", [[], [(None, "Some text."), (1, None)]])
def test_score_defaults_to_one_half_without_labels(spark, tmp_path, rows):
    scored = quality.document_quality(
        spark, write_tables(tmp_path, documents=rows, labels=[])
    ).collect()
    assert [row[1:] for row in scored] == [(False, 0.5, 1)] * len(rows)


def test_training_uses_later_lines_of_long_documents(spark):
    labels = make_df(spark, "labels", [(i, i % 2) for i in range(20)])

    def train(suffix: str) -> quality.LineModel:
        rows = [
            (
                i,
                generate_text(i, 4_000)
                + "\n"
                + (generate_text(i, 4_000) if i % 2 else suffix),
            )
            for i in range(20)
        ]
        return quality.train_line_model(
            make_df(spark, "documents", rows), labels, max_documents=20, max_chains=40
        )

    assert not np.allclose(
        train(generate_corrupted_text(0, 4_000)).weights,
        train(generate_corrupted_text(1, 4_000)).weights,
        atol=0.01,
    )


def test_score_matches_brute_force_enumeration(spark):
    n_features = 2 * quality.N_MEASURES + 1
    model = quality.LineModel(
        np.random.default_rng(0).normal(0, 0.3, (n_features, 3)), 0.7
    )
    lines = [
        generate_text(1, 20),
        generate_corrupted_text(1, 20),
        "",
        generate_text(2, 9),
        generate_corrupted_text(2, 30),
        "12 34",
    ]

    docs = make_df(spark, "documents", [(1, "\n".join(lines))])
    (score,) = docs.select(quality.quality_score("text", model)).first()

    lines = "\n".join(lines).split("\n")
    context_scores = (
        quality.expand_features(
            quality.extract_line_features(pa.array(["\n".join(lines)]))[0]
        )
        @ model.weights
    )
    emissions = (
        context_scores[:, 1]
        + np.append(0, context_scores[:-1, 0])
        + np.append(context_scores[1:, 2], 0)
    )
    labellings = np.array(list(product([0, 1], repeat=len(lines))))
    potentials = np.exp(
        labellings @ emissions + 0.7 * (np.diff(labellings) == 0).sum(axis=1)
    )
    lengths = np.array([len(line) + 1 for line in lines])
    assert score == pytest.approx(
        potentials @ labellings @ lengths / potentials.sum() / lengths.sum()
    )


def test_lbfgs_warns_when_not_converged():
    scales = np.logspace(0, 6, 30)
    with pytest.warns(RuntimeWarning, match="has not converged"):
        quality.minimise_lbfgs(
            lambda x: (scales @ (x - 1) ** 2, 2 * scales * (x - 1)), 30, max_steps=2
        )
