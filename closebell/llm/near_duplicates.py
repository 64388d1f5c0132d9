"""Cluster exact and near-duplicate documents with DartMinHash and locality-sensitive hashing (LSH).

Each document is a bag of word shingles weighted by frequency. Two documents share an edge when their
weighted Jaccard similarity meets a threshold. A duplicate class is a connected component of that graph.

DartMinHash (Christiani, 2020) assigns each shingle a region of the plane as wide as its weight, and
generates pseudorandom points (darts) in rank order. Each dart maps to one signature coordinate, and a
document keeps the lowest-ranked dart per coordinate within its regions. Two documents then match on
a coordinate with probability equal to their similarity. This costs about one dart per shingle,
whereas standard MinHash costs one hash per shingle per coordinate.

Documents that match on a whole band of coordinates share a bucket. Buckets are split into tiles of
bounded size. Each tile compares its texts exactly and emits at most one edge per document rather than
all pairs. Aggregates are materialized before being joined back so that Spark can split skewed joins.
"""

import math
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from closebell.functions.partitioning import (
    broadcast_if_small,
    find_connected_components,
)
from closebell.llm.words import UNSPACED_SCRIPT_PATTERN
from closebell.sources.folders import new_scratch_path, materialize_to_scratch

# A tile holds up to two blocks. The minimum cost per document also bounds a block's document count.
SHINGLES_PER_BLOCK = 250_000
MIN_DOC_COST = 500
FIRST_PASS_BANDS = 4
MAX_BROADCAST_ROWS = 1_000_000

# Poisson(1) CDF scaled to 64 bits. A cell's dart count is the number of bounds below its hash.
POISSON_BOUNDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(14)]) * 2**64
).astype(np.uint64)
# The increment and the two multipliers of SplitMix64.
GOLDEN, MIX_1, MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * MIX_1
    values = (values ^ values >> 27) * MIX_2
    return values ^ values >> 31


def hash_shingle_occurrences(text: str | None, shingle_size: int) -> np.ndarray:
    """Return a separate hash for each occurrence of each shingle in the text.

    Text is lowercased and split on whitespace. In scripts without spaces, each character is a word.
    Text shorter than a shingle is padded to one shingle. The Jaccard similarity of two texts' hashes
    equals the weighted Jaccard similarity of their shingles.
    """
    text = (text or "").lower()
    words = (
        (text if text.isascii() else re.sub(UNSPACED_SCRIPT_PATTERN, r" \g<0> ", text))
        .encode()
        .split()
    )
    words += [b""] * (shingle_size - len(words))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = len(words) - shingle_size + 1
    shingles = word_hashes[:n_shingles]
    for offset in range(1, shingle_size):
        shingles = shingles * GOLDEN + word_hashes[offset : offset + n_shingles]

    shingles = np.sort(shingles)
    positions = np.arange(n_shingles, dtype=np.uint64)
    first_positions = np.maximum.accumulate(
        positions * np.append(True, shingles[1:] != shingles[:-1])
    )
    return mix_hash(shingles + (positions - first_positions) * MIX_1)


def dart_minhash_signature(columns: np.ndarray, n_coordinates: int) -> np.ndarray:
    """Compute the DartMinHash signature: the minimum dart rank for each coordinate.

    Each shingle occurrence hash in ``columns`` identifies a column of unit cells in the plane. A cell's
    darts depend only on its hash, so all documents with that column get the same darts. Rows of cells
    are generated until every coordinate has a dart.
    """
    sentinel = np.iinfo(np.uint64).max
    signature = np.full(n_coordinates, sentinel, dtype=np.uint64)
    n_rows = math.ceil(n_coordinates * (math.log(n_coordinates) + 2) / len(columns))
    for first_row in count(0, n_rows):
        rows = np.arange(first_row, first_row + n_rows, dtype=np.uint64)
        cell_hashes = mix_hash(rows[:, None] * GOLDEN + columns).ravel()
        n_darts = np.searchsorted(POISSON_BOUNDS, cell_hashes)
        cell_indices = np.repeat(np.arange(len(cell_hashes)), n_darts)
        dart_no = np.cumsum(n_darts)[cell_indices] - np.arange(len(cell_indices))
        darts = mix_hash(cell_hashes[cell_indices] + dart_no.astype(np.uint64) * GOLDEN)

        coordinates = (darts >> 32) * n_coordinates >> 32
        ranks = rows[cell_indices // len(columns)] << 32 | darts & 0xFFFFFFFF
        np.minimum.at(signature, coordinates.astype(np.intp), ranks)
        if signature.max() < sentinel:
            return signature


def find_similar_in_tile(documents: list[np.ndarray], threshold: float) -> np.ndarray:
    """Return a boolean matrix of the pairs whose shingle hashes have Jaccard similarity >= threshold."""
    sizes = np.array([len(hashes) for hashes in documents])
    hashes = np.concatenate(documents)
    order = np.argsort(hashes)
    hashes, doc_indices = hashes[order], np.repeat(np.arange(len(sizes)), sizes)[order]

    # Only hashes shared between documents add to an intersection. Multiply in chunks to bound memory.
    is_repeat = np.append(False, hashes[1:] == hashes[:-1])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    hash_indices = np.cumsum(~is_repeat[is_shared]) - 1
    doc_indices = doc_indices[is_shared]
    n_shared = hash_indices[-1] + 1 if len(hash_indices) else 0
    chunk_size = 4_000_000 // len(sizes)
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, n_shared, chunk_size):
        chunk = slice(*np.searchsorted(hash_indices, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_shared - start)), dtype=np.float32
        )
        incidence[doc_indices[chunk], hash_indices[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections) >= threshold


def link_tiles(
    docs: DataFrame, tiles: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Compare the texts in each tile (a sorted ``doc_ids`` array) and return edges (doc_id, root).

    Each document is linked to the smallest id in its connected component within the tile, preserving
    connectivity with at most one row per document. Identical tiles from different bands are deduplicated.
    """
    tiles_by_doc = (
        tiles.select("doc_ids")
        .distinct()
        .withColumn("tile", F.xxhash64("doc_ids"))
        .select("tile", F.explode("doc_ids").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("tile").alias("tiles"))
        .checkpoint()
    )
    if (tiles_by_doc.agg(F.sum(F.size("tiles"))).first()[0] or 0) <= MAX_BROADCAST_ROWS:
        tiles_by_doc = F.broadcast(tiles_by_doc)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        doc_hashes = [
            hash_shingle_occurrences(text, shingle_size)
            for text in tile["text"].to_pylist()
        ]
        adjacency = find_similar_in_tile(doc_hashes, threshold)
        roots = doc_ids.copy()
        unvisited = np.ones(len(doc_ids), dtype=bool)
        for start in np.argsort(doc_ids):
            frontier = [start] if unvisited[start] else []
            while len(frontier):
                roots[frontier], unvisited[frontier] = doc_ids[start], False
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        return pa.table(
            {"doc_id": doc_ids[roots < doc_ids], "root": roots[roots < doc_ids]}
        )

    return (
        docs.join(tiles_by_doc, "doc_id")
        .distinct()
        .select(F.explode("tiles").alias("tile"), "doc_id", "text")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "doc_id long, root long")
    )


def build_within_block_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition buckets into blocks and build one tile per block, keeping comparison time linear.

    Each band partitions a large near-duplicate cluster differently, so a few bands connect nearly all of it.
    """
    n_blocks = F.ceil(F.col("bucket_charge") / block_shingles)
    return members.groupBy(
        "bucket", F.pmod(F.xxhash64("bucket", "doc_id"), n_blocks)
    ).agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))


def prune_candidates(
    docs: DataFrame, members: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Keep bucket members that could still match another class (``root``), and add a ``weak`` flag.

    Shared boilerplate fills buckets with dissimilar texts. These are pruned in linear time, with no
    false negatives, using the fraction of their shingle hashes that also occur in another class. For
    threshold t, a match requires a fraction of at least t on both sides and 2t / (1 + t) on one. Members
    below the second bound are weak, and two weak members need not be compared.
    """
    spark = docs.sparkSession
    classes = members.select("doc_id", "root").distinct()
    if classes.count() <= MAX_BROADCAST_ROWS:
        classes = F.broadcast(classes)

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes = [
            hash_shingle_occurrences(text.as_py(), shingle_size).view(np.int64)
            for text in texts
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    doc_shingles = (
        docs.join(classes, "doc_id")
        .select("doc_id", "root", hash_shingles("text").alias("columns"))
        .checkpoint()
        .select(
            "doc_id",
            "root",
            F.size("columns").alias("size"),
            F.explode("columns").alias("column"),
        )
    )
    path = new_scratch_path(spark, "contested-columns")
    shingle_flags = doc_shingles.groupBy("column").agg(
        (F.min("root") < F.max("root")).alias("contested")
    )
    shingle_flags.filter(F.col("contested")).write.parquet(path)
    overlaps = (
        doc_shingles.join(
            spark.read.schema("column long").parquet(path), "column", "left_semi"
        )
        .groupBy("doc_id")
        .agg((F.count("*") / F.min("size") + 1e-9).alias("share"))
        .filter(F.col("share") >= threshold)
    )
    return members.join(overlaps, "doc_id").withColumn(
        "weak", F.col("share") < 2 * threshold / (1 + threshold)
    )


def build_cross_class_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs that share a class or are both weak.

    A bucket's largest class, or its weak members if their total cost is higher, goes into ``n_settled``
    blocks that need not be compared with each other. The remaining members go into ``n_open`` blocks,
    each of which is paired with every other block.
    """
    cost = F.col("charge")
    largest_class = F.max(F.struct("charge", "root"))
    settled_cost = F.greatest(largest_class["charge"], F.sum("weak_charge"))
    buckets = (
        members.groupBy("bucket", "root")
        .agg(
            F.sum(cost).alias("charge"),
            F.sum(F.when(F.col("weak"), cost)).alias("weak_charge"),
        )
        .groupBy("bucket")
        .agg(
            F.when(
                largest_class["charge"] == settled_cost, largest_class["root"]
            ).alias("settled_root"),
            F.ceil(settled_cost / block_shingles).alias("n_settled"),
            F.ceil((F.sum(cost) - settled_cost) / block_shingles).alias("n_open"),
        )
        .filter(F.col("n_open") > 0)
    )
    path = new_scratch_path(members.sparkSession, "open-buckets")
    buckets.write.parquet(path)
    buckets = members.sparkSession.read.schema(buckets.schema).parquet(path)

    id_hash = F.xxhash64("doc_id")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    is_settled = F.coalesce(F.col("root") == F.col("settled_root"), "weak")
    block = F.when(is_settled, n_open + F.pmod(id_hash, n_settled)).otherwise(
        F.pmod(id_hash, n_open)
    )
    n_partners = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    return (
        members.join(buckets, "bucket")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .filter(F.col("partner") != F.col("block"))
        .groupBy("bucket", F.least("block", "partner"), F.greatest("block", "partner"))
        .agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
    )


def sketch_documents(
    docs: DataFrame, shingle_size: int, n_bands: int, band_size: int
) -> DataFrame:
    """Return each row's doc_id, text ``digest`` and ``sketch`` (n_shingles and one LSH bucket per band)."""

    @F.arrow_udf("n_shingles int, buckets array<long>")
    def compute_sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        salts = np.arange(n_bands * band_size, dtype=np.uint64) * GOLDEN
        for texts in batches:
            sizes, buckets = [], []
            for text in texts:
                hashes = hash_shingle_occurrences(text.as_py(), shingle_size)
                signature = mix_hash(dart_minhash_signature(hashes, len(salts)) + salts)
                sizes.append(len(hashes))
                buckets.append(
                    signature.reshape(n_bands, band_size).sum(axis=1).view(np.int64)
                )
            fields = [
                pa.array(sizes, pa.int32()),
                pa.array(buckets, pa.list_(pa.int64())),
            ]
            yield pa.StructArray.from_arrays(fields, ["n_shingles", "buckets"])

    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs.select(
        "doc_id", digest.alias("digest"), compute_sketch("text").alias("sketch")
    )


def find_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    n_bands: int = 32,
    band_size: int = 6,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return (doc_id, class_id) for each duplicate, where class_id is the smallest id in its class.

    The canonical document, which has that smallest id, is omitted. Matches are verified exactly and
    bucket sizes are not capped. With the default bands, the LSH false negative rate is 1 in 17,000 for
    a pair exactly at the threshold, and 1 in 4 million at similarity 0.85.

    Null text is treated as empty, and texts without words are duplicates of each other. Rows that share
    an id count as one document, and rows with a null id are skipped. Other columns are ignored, and
    empty input produces an empty result.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    sketches = sketch_documents(docs, shingle_size, n_bands, band_size).checkpoint()

    # Exact duplicates are combined map-side, and only the smallest id per digest is bucketed.
    deduped = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("root"), F.first("sketch").alias("sketch")
    )
    deduped.write.parquet(f"{scratch_path}/originals")
    originals = spark.read.schema(deduped.schema).parquet(f"{scratch_path}/originals")
    is_duplicate = F.col("root") < F.col("doc_id")
    exact_duplicates = (
        sketches.join(originals, "digest").filter(is_duplicate).select("doc_id", "root")
    )

    banded = originals.select(
        F.col("root").alias("doc_id"),
        F.greatest("sketch.n_shingles", F.lit(MIN_DOC_COST)).alias("charge"),
        F.posexplode("sketch.buckets").alias("band", "bucket"),
    )
    bucket_sizes = banded.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum("charge").alias("bucket_charge")
    )
    bucket_sizes.filter(F.col("size") > 1).write.parquet(f"{scratch_path}/buckets")
    shared_buckets = spark.read.schema(bucket_sizes.schema).parquet(
        f"{scratch_path}/buckets"
    )
    is_oversized = F.col("bucket_charge") > block_shingles
    n_shared, n_oversized = shared_buckets.agg(
        F.count("*"), F.count_if(is_oversized)
    ).first()
    members = banded.join(
        (
            F.broadcast(shared_buckets)
            if n_shared <= MAX_BROADCAST_ROWS
            else shared_buckets
        ),
        "bucket",
    )

    # First pass: fully compare single-block buckets and connect most of each large cluster.
    tiles = build_within_block_tiles(
        members.filter(~is_oversized | (F.col("band") < FIRST_PASS_BANDS)),
        block_shingles,
    )
    edges = link_tiles(docs, tiles, shingle_size, threshold).unionByName(
        exact_duplicates
    )
    classes = find_connected_components(edges.distinct().checkpoint(), "doc_id")

    # Second pass: find all remaining cross-class edges in the oversized buckets.
    if n_oversized:
        oversized_members = members.filter(is_oversized).join(classes, "doc_id", "left")
        oversized_members = oversized_members.withColumn(
            "root", F.coalesce("root", "doc_id")
        ).checkpoint()
        candidates = prune_candidates(
            docs, oversized_members, shingle_size, threshold
        ).checkpoint()
        edges = link_tiles(
            docs,
            build_cross_class_tiles(candidates, block_shingles),
            shingle_size,
            threshold,
        )
        classes = find_connected_components(
            edges.unionByName(classes).distinct().checkpoint(), "doc_id"
        )
    return classes.withColumnRenamed("root", "class_id")


def drop_duplicates(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Keep one full row for each class's canonical document, plus all rows with a null id.

    Among rows that share an id, keep the first ordered by text and then by the whole row as JSON. Only
    those rows are shuffled for this step.
    """
    ids_to_drop = broadcast_if_small(
        materialize_to_scratch(duplicates.select("doc_id"), "duplicates")
    )
    canonical_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        ids_to_drop, "doc_id", "left_anti"
    )
    repeated_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter(F.col("doc_id").isNotNull() & (F.col("count") > 1))
    )
    repeated_ids = materialize_to_scratch(repeated_ids.select("doc_id"), "repeated-ids")
    if repeated_ids.isEmpty():
        return canonical_docs.select("row.*")

    repeated_ids = broadcast_if_small(repeated_ids)
    row_no = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("row.text", F.to_json("row"))
    )
    numbered = canonical_docs.join(repeated_ids, "doc_id", "left_semi").withColumn(
        "row_no", row_no
    )
    first_rows = numbered.filter(F.col("row_no") == 1)
    return (
        canonical_docs.join(repeated_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(first_rows.select("row.*"))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a class_id and flag all but the smallest id in each class as duplicates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (
        docs.select("doc_id")
        .join(find_duplicates(docs), "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.col("class_id").isNotNull().alias("is_duplicate"),
        )
    )
