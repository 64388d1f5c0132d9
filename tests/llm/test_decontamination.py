"""Tests for benchmark decontamination, checked against a brute-force comparison of windows and items."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from closebell.llm import decontamination
from tests.llm.corpus import make_df, generate_text, words, write_tables


def get_shingles_by_doc(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Return three-word shingles by document ID. Assumes lowercase words separated by single spaces."""
    return {
        doc_id: list(zip(*(text.split()[offset:] for offset in range(3))))
        for doc_id, text in rows
    }


@pytest.mark.parametrize(
    "seed, max_broadcast_rows, starts_per_section",
    [(14, 10**6, 1024), (14, 10**6, 7), (9, 0, 1024)],
)
@pytest.mark.parametrize("exact", [False, True])
def test_finds_all_windows_at_or_above_threshold(
    spark, monkeypatch, exact, seed, max_broadcast_rows, starts_per_section
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    monkeypatch.setattr(decontamination, "STARTS_PER_SECTION", starts_per_section)
    rng = random.Random(seed)
    items = [(i, " ".join(words(i, 8 + 5 * i))) for i in range(10)]
    items.append((10, "one two three " * 6 + "four"))
    # Generate synthetic documents containing randomly edited copies of benchmark items.
    documents = []
    for i in range(150):
        passage = rng.choice(items)[1].split()
        for _ in range(rng.randrange(6)):
            position = rng.randrange(len(passage))
            passage[position : position + rng.randrange(2)] = ["edit"] * rng.randrange(
                2
            )
        context_words = words(1000 + i, rng.randrange(30))
        documents.append(
            (i, " ".join(context_words[:12] + passage + context_words[12:]))
        )

    passages_df = decontamination.find_benchmark_passages(
        make_df(spark, "documents", documents),
        make_df(spark, "benchmark", items),
        exact=exact,
    )

    item_shingles = get_shingles_by_doc(items)
    best_matches = {}
    benchmark_shingles = {
        shingle for shingles in item_shingles.values() for shingle in shingles
    }
    for doc_id, shingles in get_shingles_by_doc(documents).items():
        for item_id, item in item_shingles.items():
            for start in (
                start
                for start, shingle in enumerate(shingles)
                if shingle in benchmark_shingles
            ):
                window = [
                    shingle
                    for shingle in shingles[start : start + len(item)]
                    if shingle in benchmark_shingles
                ]
                overlap = (Counter(window) & Counter(item)).total()
                similarity = overlap / (2 * len(item) - overlap)
                if similarity >= 0.5:
                    best_matches[doc_id, item_id] = max(
                        best_matches.get((doc_id, item_id), ()), (similarity, -start)
                    )
    assert 80 < len(best_matches) < 150
    assert {
        (row.doc_id, row.item_id): (row.similarity, -row.first_word)
        for row in passages_df.collect()
    } == best_matches


def test_flags_and_drops_edited_items_at_threshold(spark, tmp_path):
    # Synthetic edits: replacing one inner word leaves 6 of 9 shingles; also replacing the last word leaves 5.
    items, at_threshold, below_threshold = [], [], []
    for i in range(100):
        passage = words(i, 11)
        items.append((i, " ".join(passage)))
        passage[5] = "edit"
        at_threshold.append((i, " ".join(words(1000 + i, 20) + passage)))
        below_threshold.append((100 + i, " ".join(passage[:-1] + ["edit"])))
    data_dir = write_tables(
        tmp_path, documents=at_threshold + below_threshold, benchmark=items
    )
    docs_df = make_df(spark, "documents", at_threshold + below_threshold)

    flagged_rows = (
        decontamination.benchmark_contamination(spark, data_dir)
        .where(F.col("contaminated"))
        .collect()
    )
    passages_df = decontamination.find_benchmark_passages(
        docs_df, make_df(spark, "benchmark", items)
    )
    clean_rows = decontamination.drop_contaminated(docs_df, passages_df).collect()

    assert sorted(map(tuple, flagged_rows)) == [
        (i, True, 0.5, str(i)) for i in range(100)
    ]
    assert sorted(row[:2] for row in clean_rows) == below_threshold


def test_repeated_passage_does_not_cause_partition_skew(spark):
    passage = words(1, 10)
    docs_df = make_df(spark, "documents", [(1, " ".join(passage * 3_600))])
    hits_df = decontamination.explode_shingles(docs_df, F.col("doc_id"), 3)
    item_shingles_df = hits_df.where(F.col("position") < 10).select(
        F.lit(1).alias("item"),
        "shingle",
        F.lit(1).alias("item_weight"),
        F.lit(10).alias("size"),
    )

    sections_df = decontamination.assign_hits_to_sections(hits_df, 10)
    candidates_df = (
        sections_df.join(item_shingles_df, "shingle")
        .select(decontamination.PAIR_KEY)
        .distinct()
    )
    windows = decontamination.score_windows(
        sections_df, candidates_df, item_shingles_df
    )
    windows = windows.withColumn("task", F.spark_partition_id()).toPandas()

    assert sorted(windows.start[windows.similarity == 1.0]) == list(range(36_000 - 11))
    assert windows.task.value_counts().max() < len(windows) / 3
    assert len(windows) == hits_df.count()


def test_matches_short_items_and_unsegmented_scripts(spark):
    # Randomly sampled Han characters with no meaning.
    han_text = "".join(map(chr, random.Random(1).sample(range(0x4E00, 0x9000), 200)))
    items = [(1, "Forty two"), (2, "Xyzzy"), (3, han_text[:60]), (4, "a b c d e")]
    documents = [
        (1, "forty-two"),
        (2, "It is forty two, xyzzy!"),
        (3, "two forty xyzzys"),
        (4, han_text[60:] + han_text[:60]),
    ]
    documents += [
        (5, han_text[:30] + "。" + han_text[31:60]),
        (6, han_text[60:]),
        (7, "a b"),
    ]

    passages_df = decontamination.find_benchmark_passages(
        make_df(spark, "documents", documents), make_df(spark, "benchmark", items)
    )

    spans = sorted(
        (row.doc_id, row.item_id, row.first_word, row.n_words)
        for row in passages_df.collect()
    )
    assert spans == [
        (1, 1, 0, 2),
        (2, 1, 2, 2),
        (2, 2, 4, 1),
        (4, 3, 140, 60),
        (5, 3, 0, 60),
    ]


def test_handles_edge_case_rows(spark, tmp_path):
    item = "Große Frage: " + generate_text(1, 30)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, generate_text(2, 15)),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    documents = [
        (1, generate_text(10, 100_000) + " " + item.upper().replace(" ", "!!\n")),
        (2, item),
        (2, item),
        (2, generate_text(11, 50)),
        (None, generate_text(2, 15)),
        (None, "?!"),
        (3, None),
        (4, ""),
    ]
    data_dir = write_tables(tmp_path, documents=documents, benchmark=items)
    docs_df = make_df(spark, "documents", documents)

    report = decontamination.benchmark_contamination(spark, data_dir).collect()
    passages_df = decontamination.find_benchmark_passages(
        docs_df, make_df(spark, "benchmark", items)
    )
    clean_df = decontamination.drop_contaminated(docs_df, passages_df)

    expected_contaminated = [
        (1, True, 1.0, "1,2"),
        (2, True, 1.0, "1,2"),
        (2, True, 1.0, "1,2"),
        (None, True, 1.0, ""),
    ]
    expected_clean = [(doc_id, False, 0.0, "") for doc_id in (2, None, 3, 4)]
    assert Counter(map(tuple, report)) == Counter(
        expected_contaminated + expected_clean
    )
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        [documents[3], *documents[5:]]
    )


@pytest.mark.parametrize(
    "documents, items", [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_input_reports_no_contamination(spark, tmp_path, documents, items):
    data_dir = write_tables(tmp_path, documents=documents, benchmark=items)
    report = decontamination.benchmark_contamination(spark, data_dir).collect()
    assert [row.contaminated for row in report] == [False] * len(documents)
