"""Tests for token counts and token shards, using full-text tokenization as the reference."""

import os
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebell.llm import tokens
from tests.llm.corpus import make_df, generate_text, write_tables

WORDS, BYTES = (
    str(Path(os.environ["TOKENIZER_DIR"], name))
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
TOKENIZERS = {path: Tokenizer.from_file(path) for path in (WORDS, BYTES)}
ENCODER = tokens.Encoder(tokens.read_vocabulary(WORDS))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "It's   WE'LL see, don't!'s 12345 <|endoftext|>a<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "café ́x İstanbul ΟΔΟΣ ǅ ﬁn 日本語のテキスト 😀😀 a\xa0b c\x85d\x1ce\x00f​g",
    "z" * 20_000,
    generate_text(0, 60_000),
]
ROWS = [(-i, text) for i, text in enumerate(EDGE_CASE_TEXTS, 1)]
ROWS += [(i * 7 % 900, generate_text(i, i % 90)) for i in range(900)]
ROWS += [ROWS[20], (None, "No id.")]


def encode(text: str | None, vocabulary: str = WORDS) -> list[int]:
    return TOKENIZERS[vocabulary].encode(text or "", add_special_tokens=False).ids


FRAGMENT_STRATEGY = (
    st.sampled_from([" ", "\n", "'s", "<|endoftext|>"])
    | st.text(tokens.LETTERS + tokens.PUNCTUATION)
    | st.text()
)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(FRAGMENT_STRATEGY).map("".join)))
def test_per_unit_encoding_matches_full_text_encoding(texts):
    batches = [pa.record_batch({"text": [text]}) for text in texts]
    actual = [
        id_lists[0].as_py()
        for _, id_lists in ENCODER.apply(ENCODER.ids, pa.int32(), batches)
    ]
    assert actual == [encode(text) for text in texts]


def test_cache_eviction_and_batch_slicing_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_UNITS", 50)
    monkeypatch.setattr(tokens, "BYTES_PER_SLICE", 700)
    texts = [generate_text(seed, 40) for seed in range(40)]

    slices = list(
        ENCODER.apply(ENCODER.ids, pa.int32(), [pa.record_batch({"text": texts})])
    )

    assert ENCODER.by_unit and len(slices) > 5
    assert [ids for _, id_lists in slices for ids in id_lists.to_pylist()] == [
        encode(text) for text in texts
    ]


def test_token_counts_match_tokenizer(spark, tmp_path):
    actual = tokens.token_counts(
        spark, write_tables(tmp_path, documents=ROWS)
    ).collect()

    sizes = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in ROWS
    ]
    assert Counter(map(tuple, actual)) == Counter(
        (*row, row[2] > 2048) for row in sizes
    )


@pytest.mark.parametrize("vocabulary", [WORDS, BYTES], ids=["words", "bytes"])
def test_token_counts_match_when_pre_tokens_exceed_broadcast_limit(spark, vocabulary):
    counts_df = tokens.count_tokens(
        make_df(spark, "documents", ROWS), vocabulary, max_broadcast_pre_tokens=200
    )

    expected = Counter((doc_id, len(encode(text, vocabulary))) for doc_id, text in ROWS)
    assert (
        Counter((row.doc_id, row.n_tokens) for row in counts_df.collect()) == expected
    )


def test_shards_contain_all_token_ids_in_document_order(spark, tmp_path):
    actual = (
        tokens.token_shards(spark, write_tables(tmp_path, documents=ROWS))
        .orderBy("start")
        .collect()
    )

    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0]))
    id_lists = [encode(text) + [2] for _, text in sorted_rows]
    assert [tuple(row) for row in actual] == [
        (doc_id, start, len(ids), crc32(np.array(ids, "<u4")))
        for (doc_id, _), ids, start in zip(
            sorted_rows, id_lists, accumulate(map(len, id_lists), initial=0)
        )
    ]


def test_shard_layout_supports_data_skipping(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(6000)]
    out_dir = str(tmp_path / "shards")
    tokens.write_token_shards(
        make_df(spark, "documents", rows),
        out_dir,
        BYTES,
        end_id=50256,
        row_group_bytes=16_000,
        rows_per_page=50,
    )

    footers = [
        pq.read_metadata(path)
        for path in sorted(Path(out_dir, "tokens").glob("*.parquet"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    doc_id_stats = [row_group.column(0).statistics for row_group in row_groups]
    bounds = [bound for stats in doc_id_stats for bound in (stats.min, stats.max)]
    document_df = tokens.read_token_shards(spark, out_dir).filter(
        F.col("doc_id") == 4321
    )

    assert len(row_groups) > len(footers)
    assert bounds == sorted(bounds)
    assert "DELTA_BINARY_PACKED" in row_groups[0].column(0).encodings
    assert "RLE_DICTIONARY" in row_groups[0].column(3).encodings
    assert (
        row_groups[0].column(0).has_column_index
        and row_groups[0].column(3).has_offset_index
    )
    assert document_df.first().token_ids == encode(rows[4321][1], BYTES) + [50256]


def test_shards_exceed_byte_limit_by_at_most_one_document(spark):
    rows = [
        (doc_id, "x" * (10 if doc_id < 900 else 3_000)) for doc_id in range(1_000)
    ] + [(None, None), (5, "y")]
    sharded_df = tokens.partition_into_shards(
        make_df(spark, "documents", rows).select("doc_id", "text"), 10_000
    )
    actual = sharded_df.withColumn("shard", F.spark_partition_id()).collect()

    assert [row.doc_id for row in actual] == [*range(6), *range(5, 1_000), None]
    for _, shard_rows in groupby(actual, key=lambda row: row.shard):
        assert sum(len(row.text or "") for row in list(shard_rows)[:-1]) <= 10_000


def test_empty_table_produces_no_counts_or_shards(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[])
    assert tokens.token_counts(spark, data_dir).collect() == []
    assert tokens.token_shards(spark, data_dir).collect() == []
