"""Count the tokens in a corpus, and store the corpus as token ids in Parquet shards.

Both jobs take a ``tokenizers`` vocabulary file and match that library's output exactly,
without added special tokens, truncation or padding.
"""

import os
import re
import string
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebell.sources.folders import new_scratch_path, materialize_to_scratch

DEFAULT_VOCABULARY = "word_bpe_49k.json"
BYTES_PER_SLICE = 2 << 20
MAX_REMEMBERED_UNITS = 340_000
MAX_BROADCAST_SHARDS = 2_000_000

# A plain word is a sequence of Latin-1 letters followed by this punctuation; either part may be empty.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = '!"#$%&()*+,-./:;=?@'


def read_vocabulary(path: str | None) -> str:
    """The tokenizer as JSON for the tasks. The default is word_bpe_49k.json in $TOKENIZER_DIR."""
    tokenizer = Tokenizer.from_file(
        path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def split_into_units(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct units in the texts, and each text as a list of indices into them.

    Texts are split on ASCII whitespace. A plain word yields two units: its lowercased letters and its
    trailing punctuation. Any other word is kept unchanged as a single unit.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = encoded.dictionary
    letters = pc.ascii_rtrim(words, PUNCTUATION)
    punct = pc.utf8_ltrim(words, LETTERS)
    is_plain = pc.equal(
        pc.add(pc.binary_length(letters), pc.binary_length(punct)),
        pc.binary_length(words),
    )
    parts = [
        pc.if_else(is_plain, pc.utf8_lower(letters), words),
        pc.if_else(is_plain, punct, ""),
    ]
    units = pa.concat_arrays(parts).dictionary_encode()

    indices = units.indices.to_numpy().reshape(2, -1).T
    is_nonempty = pc.binary_length(units.dictionary).to_numpy()[indices] > 0
    offsets = np.append(0, is_nonempty.sum(axis=1).cumsum()).astype(np.int32)
    word_units = pa.ListArray.from_arrays(offsets, indices[is_nonempty]).take(
        encoded.indices
    )
    text_offsets = word_units.offsets.take(word_lists.offsets)
    return units.dictionary, pa.ListArray.from_arrays(text_offsets, word_units.values)


class Encoder:
    """Runs a tokenizer's two stages separately: text to normalised pre-tokens, and pre-token to ids.

    Many tokenizers drop whitespace, lowercase the text and split letters from punctuation. For those, a
    text's output is the concatenation of its units' outputs, which are cached because most units repeat.
    A probe string with all plain characters and whitespace checks whether this fast path applies.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.added = {
            token.content: idx
            for idx, token in self.tokenizer.get_added_tokens_decoder().items()
        }

        self.by_unit = False
        probe = f" {LETTERS}{PUNCTUATION}\tIt's\nA\v2nd\ftest,\r \n{PUNCTUATION[::-1]} {LETTERS[::-1]} "
        expected = self.split(probe)
        self.spelling = {ord(letter): "".join(self.split(letter)) for letter in LETTERS}
        self.by_unit = True
        units, indices = split_into_units(pa.array([probe]))
        actual = [
            part
            for unit in units.take(indices.values).to_pylist()
            for part in self.split(unit)
        ]
        self.by_unit = actual == expected and all(
            re.fullmatch(r"[<\[]\S+", token) for token in self.added
        )

    def split(self, text: str) -> list[str]:
        """Normalise and pre-tokenize a text that contains no added tokens."""
        if self.by_unit and not text.strip(LETTERS):
            return [text.translate(self.spelling)] if text else []
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer is not None else text
        if pre_tokenizer is None:
            return [normalized] if normalized else []
        return [
            pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def pre_tokens(self, text: str) -> list[str]:
        """Pre-tokenize a text, keeping each added token, such as ``<|endoftext|>``, as a single pre-token."""
        result, cursor = [], 0
        if any(map(text.__contains__, self.added)):
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            for token, (start, end) in zip(encoding.tokens, encoding.offsets):
                if token in self.added and token in text[start:end]:
                    result += [*self.split(text[cursor:start]), token]
                    cursor = end
        return result + self.split(text[cursor:])

    def pieces(self, pre_token: str) -> list[int]:
        if pre_token in self.added:
            return [self.added[pre_token]]
        return [piece.id for piece in self.model.tokenize(pre_token)]

    def ids(self, text: str) -> list[int]:
        return [
            token_id
            for pre_token in self.pre_tokens(text)
            for token_id in self.pieces(pre_token)
        ]

    def apply(
        self,
        tokenize: Callable[[str], list],
        item_type: pa.DataType,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield size-bounded slices of the batches, each with its texts' ``pre_tokens`` or ``ids``."""
        cache_index, cache = {}, pa.array([], pa.list_(item_type))
        for batch in batches:
            rows_per_slice = 1 + len(batch) * BYTES_PER_SLICE // (batch.nbytes + 1)
            for start in range(0, len(batch), rows_per_slice):
                rows = batch.slice(start, rows_per_slice)
                texts = rows["text"].fill_null("")
                if not self.by_unit:
                    yield rows, pa.array(map(tokenize, texts.to_pylist()), cache.type)
                    continue

                # Evict the newest entries: units are indexed by first occurrence, so frequent ones come early.
                if len(cache_index) > MAX_REMEMBERED_UNITS:
                    cache_index = dict(
                        islice(cache_index.items(), MAX_REMEMBERED_UNITS * 3 // 4)
                    )
                units, text_units = split_into_units(texts)
                units, n_cached = units.to_numpy(zero_copy_only=False), len(cache_index)
                indices = np.array(
                    [cache_index.setdefault(unit, len(cache_index)) for unit in units],
                    dtype=np.int32,
                )
                new_entries = pa.array(
                    map(tokenize, units[indices >= n_cached]), cache.type
                )
                cache = pa.concat_arrays([cache[:n_cached], new_entries])

                unit_tokens = cache.take(indices).take(text_units.values)
                yield rows, pa.ListArray.from_arrays(
                    unit_tokens.offsets.take(text_units.offsets), unit_tokens.values
                )
                pa.default_memory_pool().release_unused()


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    max_broadcast_pre_tokens: int = 2_000_000,
) -> DataFrame:
    """Count the tokens in each text without materializing its ids. Returns doc_id, n_bytes and n_tokens.

    A text's count is the sum of frequency times subword count over its distinct pre-tokens. The model
    tokenizes each distinct pre-token in the corpus once. Short pre-tokens that account for at least
    1 / ``max_broadcast_pre_tokens`` of all frequency entries use a broadcast join, which caps the
    broadcast table at ``max_broadcast_pre_tokens`` rows. Only the rest use a shuffle join.

    The result has one row per input row, even for null or duplicate ids. A null text has zero tokens,
    and long texts are not truncated. Other columns are ignored, and empty input returns an empty
    result.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    scratch_dir = new_scratch_path(spark, "token-counts")

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json.value)
        for rows, pre_tokens in encoder.apply(encoder.pre_tokens, pa.string(), batches):
            encoded = pre_tokens.flatten().dictionary_encode()
            packed_keys = (
                pre_tokens.value_parent_indices().to_numpy() << 32
                | encoded.indices.to_numpy()
            )
            unique_keys, counts = np.unique(packed_keys, return_counts=True)
            frequencies = pa.MapArray.from_arrays(
                np.searchsorted(unique_keys >> 32, np.arange(len(rows) + 1)).astype(
                    np.int32
                ),
                encoded.dictionary.take(unique_keys & 0xFFFFFFFF),
                pa.array(counts, pa.int32()),
            )
            yield rows.drop_columns("text").append_column("frequencies", frequencies)

    @F.arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_json.value)
        for pre_tokens in batches:
            yield pa.array(
                [
                    len(encoder.pieces(pre_token))
                    for pre_token in pre_tokens.to_pylist()
                ],
                pa.int32(),
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    term_frequencies = (
        docs.select(F.col("doc_id").cast("long"), n_bytes.alias("n_bytes"), "text")
        .mapInArrow(
            count_pre_tokens, "doc_id long, n_bytes long, frequencies map<string, int>"
        )
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    # Materialize to keep row_no stable. A large dictionary page stores each pre-token once per row group.
    term_frequencies.write.option("parquet.dictionary.page.size", 16 << 20).parquet(
        f"{scratch_dir}/documents", compression="zstd"
    )
    documents = spark.read.schema(term_frequencies.schema).parquet(
        f"{scratch_dir}/documents"
    )
    entries = documents.select(
        "row_no", F.explode("frequencies").alias("pre_token", "frequency")
    )

    pre_token_stats = (
        entries.groupBy("pre_token")
        .count()
        .withColumn("n_pieces", count_pieces("pre_token"))
    )
    pre_token_stats.write.parquet(f"{scratch_dir}/pieces", compression="zstd")
    piece_counts = spark.read.schema(pre_token_stats.schema).parquet(
        f"{scratch_dir}/pieces"
    )
    n_entries = piece_counts.agg(F.sum("count")).first()[0] or 0
    is_common = (F.col("count") >= n_entries / max_broadcast_pre_tokens) & (
        F.length("pre_token") <= 32
    )
    common = F.broadcast(piece_counts.filter(is_common).drop("count"))
    rare = piece_counts.filter(~is_common).drop("count")

    totals = (
        entries.join(common, "pre_token")
        .unionByName(
            entries.join(common, "pre_token", "left_anti").join(rare, "pre_token")
        )
        .groupBy("row_no")
        .agg(
            F.sum(F.col("frequency").cast("long") * F.col("n_pieces")).alias("n_tokens")
        )
    )
    return documents.join(totals, "row_no", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens")
    )


def partition_into_shards(docs: DataFrame, bytes_per_shard: int) -> DataFrame:
    """Range-partition and sort ``docs`` (doc_id, text) into contiguous shards in doc_id order.

    Shard boundaries come from a running sum of text bytes, computed within ranges and then across them,
    so a shard exceeds its target size by at most its last document and any duplicates of it. This step
    shuffles only lengths. Each text is then assigned to a shard by binary search over the boundaries.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_last"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    docs = docs.withColumn("key", sort_key)
    n_bytes = F.col("n_bytes")
    sizes = docs.groupBy("key").agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + 1).alias("n_bytes")
    )
    ranges = sizes.repartitionByRange("key").withColumn(
        "range_no", F.spark_partition_id()
    )
    ranges = materialize_to_scratch(ranges, "text-sizes")

    # Use smaller shards for a small corpus so that every core gets one.
    total_bytes = ranges.agg(F.zeroifnull(F.sum(n_bytes))).first()[0]
    bytes_per_shard = min(
        bytes_per_shard,
        total_bytes // docs.sparkSession.sparkContext.defaultParallelism + 1,
    )
    range_offsets = (
        ranges.groupBy("range_no")
        .agg(F.sum(n_bytes).alias("n_bytes"))
        .select(
            "range_no",
            (F.sum(n_bytes).over(Window.orderBy("range_no")) - n_bytes).alias("before"),
        )
    )
    byte_offset = (
        F.col("before")
        + F.sum(n_bytes).over(Window.partitionBy("range_no").orderBy("key"))
        - n_bytes
    )
    shard_min_keys = materialize_to_scratch(
        ranges.join(F.broadcast(range_offsets), "range_no")
        .withColumn("shard", F.floor(byte_offset / bytes_per_shard))
        .groupBy("shard")
        .agg(F.min("key").alias("first")),
        "shard-cuts",
    )

    n_shards = max(shard_min_keys.count(), 1)
    shard = F.col("shard")
    boundaries = shard_min_keys.agg(F.sort_array(F.collect_list("first"))).scalar()
    docs = docs.withColumns({"cuts": boundaries, "shard": F.lit(0)})
    for step in (1 << bit for bit in reversed(range(n_shards.bit_length()))):
        reaches_boundary = F.get("cuts", shard + step) <= F.col("key")
        docs = docs.withColumn(
            "shard", F.when(reaches_boundary, shard + step).otherwise(shard)
        )
    shards = docs.drop("cuts").repartitionById(n_shards, "shard")
    return shards.sortWithinPartitions("key").select("doc_id", "text")


def write_token_shards(
    docs: DataFrame,
    out_dir: str,
    vocabulary_path: str | None = None,
    end_id: int = 2,
    text_bytes_per_shard: int = 80 << 20,
    row_group_bytes: int = 8 << 20,
    rows_per_page: int = 256,
) -> None:
    """Encode each text, append ``end_id``, and write the token ids to a new directory in doc_id order.

    ``out_dir/tokens`` has one Parquet file per shard and one row per document. The ids are a
    dictionary-encoded list column, and doc_id, offset (within the shard) and n_tokens are delta-encoded.
    Row groups and pages are small and sorted, so their indexes let a reader fetch a few documents,
    or only the lengths, without decoding the rest. ``out_dir/shards`` records each shard's offset in
    the token stream. It is written last, so an interrupted run cannot be read as a complete dataset.

    Every input row is written, including duplicates. A null text is treated as empty and gets only
    ``end_id``. Null ids sort last, and ties are broken by a hash of the text. Other columns are ignored,
    and empty input produces an empty dataset. Long texts are never truncated or split across shards.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json.value)
        n_written = 0
        for rows, id_lists in encoder.apply(encoder.ids, pa.int32(), batches):
            offsets = id_lists.offsets.to_numpy()
            ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "offset": n_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids
                    ),
                }
            )
            n_written += len(ids)

    tokens = (
        partition_into_shards(
            docs.select(F.col("doc_id").cast("long"), "text"), text_bytes_per_shard
        )
        .mapInArrow(
            encode_shard,
            "doc_id long, offset long, n_tokens long, token_ids array<int>",
        )
        .withColumn("shard", F.spark_partition_id())
    )
    parquet_options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#offset": "false",
        "parquet.enable.dictionary#n_tokens": "false",
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": rows_per_page,
    }
    tokens.write.options(**parquet_options).parquet(
        f"{out_dir}/tokens", compression="zstd"
    )

    # An unpartitioned window is safe here because there is only one row per shard.
    running_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shard_index = (
        spark.read.schema(tokens.schema)
        .parquet(f"{out_dir}/tokens")
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.sum("n_tokens").alias("shard_tokens"),
        )
        .withColumn(
            "shard_start",
            F.sum("shard_tokens").over(running_window) - F.col("shard_tokens"),
        )
    )
    shard_index.write.parquet(f"{out_dir}/shards")


def read_token_shards(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the stored documents: doc_id, start (offset in the full token stream), n_tokens and token_ids.

    Filters on doc_id and column pruning are pushed down to the Parquet reader.
    """
    shard_index = spark.read.parquet(f"{out_dir}/shards").select("shard", "shard_start")
    if shard_index.count() <= MAX_BROADCAST_SHARDS:
        shard_index = F.broadcast(shard_index)
    return (
        spark.read.parquet(f"{out_dir}/tokens")
        .join(shard_index, "shard")
        .select(
            "doc_id",
            (F.col("shard_start") + F.col("offset")).alias("start"),
            "n_tokens",
            "token_ids",
        )
    )


def token_counts(
    spark: SparkSession, data_dir: str, context_length: int = 2048
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs).withColumn(
        "over_limit", F.col("n_tokens") > context_length
    )


def token_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as token shards, then read back each document's offset, length and checksum.

    ``ids_crc32`` is the CRC-32 of the document's token ids as little-endian unsigned 32-bit integers.
    """
    out_dir = out_dir or new_scratch_path(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), out_dir)

    @F.arrow_udf("long")
    def checksum(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_ids],
            pa.int64(),
        )

    return read_token_shards(spark, out_dir).select(
        "doc_id", "start", "n_tokens", checksum("token_ids").alias("ids_crc32")
    )
