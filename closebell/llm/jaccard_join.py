"""Exact Jaccard similarity self-join over word shingles, using grouped prefix filtering.

Shingles are globally ordered by ascending frequency, so two sets can only be similar if their prefixes
share a shingle (Chaudhuri et al., 2006; Xiao et al., 2008). Sets with the same size and prefix pass or
fail that filter together, so they are collapsed into one group (Bouros et al., 2012). The filters run on
pairs of groups, and only the resulting candidate pairs are expanded and verified against the texts.

Pairwise expansion would be quadratic in the size of a near-duplicate cluster. Instead, likely matches are
packed into bounded-size blocks, and each task verifies a tile of one or two blocks with one matrix
product. The first pass verifies pairs within each block, which connects most of a cluster. The second
pass finds all remaining links, skipping pairs that are already connected.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from closebell.functions.partitioning import (
    broadcast_if_small,
    find_connected_components,
)
from closebell.llm.near_duplicates import GOLDEN, mix_hash
from closebell.llm.words import WHITE_SPACE, iter_slices, split_words
from closebell.sources.folders import materialize_to_scratch

# Per-task work limits. Each set has a minimum cost, which caps the number of small sets in a block.
BYTES_PER_CHUNK = 12 << 20
SHINGLES_PER_BLOCK = 200_000
MIN_DOC_COST = 400
POSTINGS_PER_SALT = 200

PREFIXES_SCHEMA = (
    "doc_id long, size int, digest binary, n_unique int, prefix array<long>"
)
LINKS_SCHEMA = "doc_id long, root long, jaccard double"


@dataclass(frozen=True)
class SimilarityJoin:
    """Result of a similarity self-join.

    ``members`` (doc_id, n_shingles, set_id) maps each document to the smallest id with an identical set.
    ``links`` (doc_id, root, jaccard) links a set to a similar set with a smaller id; both ids are set_ids.
    ``components`` (doc_id, root) maps each non-root set to the smallest id in its connected component.
    """

    members: DataFrame
    links: DataFrame
    components: DataFrame


def shingle_sets(docs: pa.Table, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle yields one hash."""
    sets = []
    for doc_slice in iter_slices(docs):
        words = split_words(doc_slice["text"], WHITE_SPACE)
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]

        # Zero-pad each text so that shingles do not cross document boundaries.
        padded = np.zeros(
            len(hashes) + len(doc_slice) * shingle_words + shingle_words, np.uint64
        )
        padded[np.arange(len(hashes)) + words.text_of * shingle_words] = hashes
        shingles = padded[:-shingle_words]
        for offset in range(1, shingle_words):
            shingles = (
                mix_hash(shingles) * GOLDEN + padded[offset : offset - shingle_words]
            )

        starts = (
            np.cumsum(words.n_words + shingle_words) - words.n_words - shingle_words
        )
        lengths = np.maximum(words.n_words - shingle_words + 1, words.n_words > 0)
        for start, length in zip(starts.tolist(), lengths.tolist()):
            doc_shingles = np.sort(shingles[start : start + length])
            sets.append(
                doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                if length
                else doc_shingles
            )
    return sets


def counting_keys(shingles: np.ndarray, n_ranges: int) -> np.ndarray:
    """Build each shingle's count key: its hash range in the high bits, followed by a 32-bit fingerprint.

    The few shingles whose keys collide are counted together. This is safe: any fixed order gives exact results.
    """
    return (shingles >> 32) * np.uint64(n_ranges) >> 32 << 32 | shingles & 0xFFFFFFFF


def to_list_array(values: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), values)


def find_prefixes(
    docs: DataFrame, shingle_words: int, threshold: Fraction, chunk_bytes: int
) -> DataFrame:
    """Compute the ``size``, ``digest`` and prefix of each row's shingle set, ordered by document frequency.

    Shingles unique to one document sort first and cannot match. The prefix is therefore stored as their
    count, ``n_unique``, plus the shared shingles that follow. Most prefixes have no shared shingles.

    The corpus is hash-partitioned into chunks. Each chunk sends each distinct shingle once, in packed
    arrays, to the hash range that counts it, and receives a one-byte frequency level. This avoids skew,
    even for a shingle found in every document, and avoids shuffling one row per shingle.
    """
    n_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 100)).first()[0]
        or 0
    )
    n_chunks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / chunk_bytes),
    )

    def count_chunk_shingles(key: tuple, chunk: pa.Table) -> pa.Table:
        shingles = np.concatenate(shingle_sets(chunk, shingle_words))
        keys, counts = np.unique(counting_keys(shingles, n_chunks), return_counts=True)
        ranges, sizes = np.unique(keys >> 32, return_counts=True)
        packed = {
            "keys": to_list_array(
                keys.astype(np.uint32).view(np.int32), np.cumsum(sizes)
            ),
            "counts": to_list_array(
                np.minimum(counts, 127).astype(np.int8), np.cumsum(sizes)
            ),
        }
        return pa.table(
            {
                "chunk": pa.repeat(key[0], len(ranges)),
                "range": ranges.astype(np.int64),
                **packed,
            }
        )

    def compute_frequency_levels(partials: pa.Table) -> pa.Table:
        _, key_indices = np.unique(
            pc.list_flatten(partials["keys"]).to_numpy(), return_inverse=True
        )
        frequencies = np.bincount(
            key_indices, pc.list_flatten(partials["counts"]).to_numpy()
        )
        levels = np.ceil(3 * np.log2(frequencies)).astype(np.int8)[key_indices]
        ends = np.cumsum(pc.list_value_length(partials["keys"]).to_numpy())
        return pa.table(
            {
                "home": partials["chunk"],
                "range": partials["range"],
                "levels": to_list_array(levels, ends),
            }
        )

    def extract_prefixes(chunk: pa.Table, chunk_levels: pa.Table) -> pa.Table:
        sets = shingle_sets(chunk, shingle_words)
        _, key_indices = np.unique(
            counting_keys(np.concatenate(sets), n_chunks), return_inverse=True
        )
        levels = pc.list_flatten(chunk_levels.sort_by("range")["levels"]).to_numpy()[
            key_indices
        ]
        sizes = np.array([len(doc_shingles) for doc_shingles in sets], np.int32)

        n_unique, prefixes = [], []
        for doc_shingles, doc_levels in zip(sets, np.split(levels, np.cumsum(sizes))):
            prefix_length = (
                len(doc_shingles) - math.ceil(threshold * len(doc_shingles)) + 1
            )
            n_unique.append(len(doc_shingles) - np.count_nonzero(doc_levels))
            frequency_order = (
                np.argsort(doc_levels, kind="stable")
                if n_unique[-1] < prefix_length
                else []
            )
            prefixes.append(
                doc_shingles[frequency_order[n_unique[-1] : prefix_length]].view(
                    np.int64
                )
            )
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "size": sizes,
                "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "n_unique": np.array(n_unique, np.int32),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    chunks = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(n_chunks)))
    chunks = chunks.repartition(n_chunks, "chunk")
    freq_levels = (
        chunks.groupBy("chunk")
        .applyInArrow(
            count_chunk_shingles,
            "chunk long, range long, keys array<int>, counts array<tinyint>",
        )
        .groupBy("range")
        .applyInArrow(
            compute_frequency_levels, "home long, range long, levels array<tinyint>"
        )
        .repartition(n_chunks, "home")
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(freq_levels.groupBy("home"))
        .applyInArrow(extract_prefixes, PREFIXES_SCHEMA)
    )


def passes_candidate_filters(one: Column, other: Column, threshold: Fraction) -> Column:
    """Apply the length and positional filters to two postings (size, position) of the first shared shingle."""
    max_overlap = F.least(
        one["size"] - one["position"], other["size"] - other["position"]
    ).cast("long")
    return (
        max_overlap * threshold.denominator
        >= (one["size"] + other["size"] - max_overlap) * threshold.numerator
    )


def verify_tiles(
    docs: DataFrame,
    tiles: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    all_links: bool,
) -> DataFrame:
    """Compute exact similarities within each of ``tiles`` (tile, doc_id) and return ``LINKS_SCHEMA`` rows.

    Unless ``all_links`` is set, each tile emits only a spanning forest, with at most one link per text.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        sets = shingle_sets(tile, shingle_words)
        doc_ids = tile["doc_id"].to_numpy()
        sizes = np.array([len(doc_shingles) for doc_shingles in sets])
        _, shingle_indices, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )

        # Only shared shingles contribute to an overlap. Multiply in column batches to limit memory use.
        is_shared = (doc_freqs > 1)[shingle_indices]
        rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
        columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_indices[is_shared]]
        n_columns = np.sum(doc_freqs > 1)
        overlaps = np.zeros((len(sets), len(sets)), np.int64)
        batch_width = max(1, 4_000_000 // len(sets))
        for batch_start in range(0, n_columns, batch_width):
            in_batch = (columns >= batch_start) & (columns < batch_start + batch_width)
            incidence = np.zeros(
                (len(sets), min(batch_width, n_columns - batch_start)), np.float32
            )
            incidence[rows[in_batch], columns[in_batch] - batch_start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        unions = sizes[:, None] + sizes - overlaps
        adjacency = (
            overlaps * threshold.denominator >= unions * threshold.numerator
        ) & (overlaps > 0)

        src, dst = (
            np.nonzero(np.tril(adjacency, -1))
            if all_links
            else spanning_forest(adjacency)
        )
        jaccard = overlaps[src, dst] / unions[src, dst]
        links = pa.table(
            {"doc_id": doc_ids[src], "root": doc_ids[dst], "jaccard": jaccard}
        )
        return links.filter(doc_ids[src] != doc_ids[dst])

    tiled_docs = docs.join(
        broadcast_if_small(materialize_to_scratch(tiles, "tiles")), "doc_id"
    )
    return materialize_to_scratch(
        tiled_docs.groupBy("tile").applyInArrow(verify_tile, LINKS_SCHEMA),
        "verified-links",
    )


def spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of a symmetric adjacency matrix as (higher, lower) endpoint index arrays."""
    parents = np.arange(len(adjacency))
    unvisited = np.ones(len(adjacency), dtype=bool)
    for start in range(len(adjacency)):
        frontier = np.array([start] if unvisited[start] else [], dtype=int)
        while len(frontier):
            unvisited[frontier] = False
            next_frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            parents[next_frontier] = frontier[
                adjacency[np.ix_(frontier, next_frontier)].argmax(axis=0)
            ]
            frontier = next_frontier
    children = np.flatnonzero(parents != np.arange(len(adjacency)))
    return np.maximum(children, parents[children]), np.minimum(
        children, parents[children]
    )


def pack_into_blocks(
    sets: DataFrame, postings: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Assign each set (doc_id, group) to a ``block`` with its likely matches.

    A shingle's leader is the group that has it at the lowest position. Each group is assigned to the first
    of its shingles' leaders that passes the candidate filters, and each leader gets separate blocks. A
    group is split across blocks only if it exceeds the block size. ``guests`` holds the first and last
    eligible leaders, which are verified along with the block.
    """
    posting = F.struct("position", "group", "size")
    leaders = postings.groupBy("shingle").agg(
        F.min(posting).alias("leading"), F.count("*").alias("n_groups")
    )
    leaders = materialize_to_scratch(
        leaders.filter(F.col("n_groups") > 1).drop("n_groups"), "leaders"
    )
    eligible_leader = F.when(
        passes_candidate_filters(F.col("leading"), posting, threshold), F.col("leading")
    )
    first_leader, last_leader = (
        F.coalesce(agg_fn(eligible_leader)["group"], "group")
        for agg_fn in (F.min, F.max)
    )
    group_leaders = materialize_to_scratch(
        postings.join(broadcast_if_small(leaders), "shingle", "left")
        .groupBy("group", "group_charge")
        .agg(
            first_leader.alias("leader"),
            F.array(first_leader, last_leader).alias("guests"),
        ),
        "followers",
    )
    n_blocks = F.ceil(F.sum("group_charge") / block_size).alias("n_blocks")
    block_counts = materialize_to_scratch(
        group_leaders.groupBy("leader").agg(n_blocks), "followings"
    )

    block_offset = F.pmod(
        F.xxhash64("doc_id"), F.ceil(F.col("group_charge") / block_size)
    )
    block_id = F.xxhash64(
        "leader",
        F.pmod(F.pmod(F.xxhash64("group"), "n_blocks") + block_offset, "n_blocks"),
    )
    return (
        sets.join(broadcast_if_small(group_leaders), "group")
        .join(broadcast_if_small(block_counts), "leader")
        .select("doc_id", "group", "guests", block_id.alias("block"))
    )


def find_candidate_blocks(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """For each unit, find every ``other_block`` that holds a candidate match in another ``component``.

    A unit consists of the sets that share a (group, component, block) key. The smaller of two similar sets
    has their first shared shingle in the shorter indexing prefix, so documents that merely share a long
    passage are never paired. Units in a shingle's largest component (``settled``) are not paired with each
    other either. Long posting lists are salted, and pairs are reduced to blocks within the join stage.
    """
    n_postings = F.col("n_postings")
    in_largest_component = F.col("is_settled")
    multi_component_shingles = materialize_to_scratch(
        postings.groupBy("shingle", "component")
        .agg(F.count("*").alias("n_postings"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct(n_postings, "component"))["component"].alias("settled"),
            F.ceil(F.sum(n_postings) / POSTINGS_PER_SALT).alias("n_salts"),
            F.count("*").alias("n_components"),
        )
        .filter(F.col("n_components") > 1),
        "contested-shingles",
    )
    posting = F.struct("group", "component", "block", "size", "position")
    candidate_postings = postings.join(
        broadcast_if_small(multi_component_shingles), "shingle"
    ).withColumns(
        {"is_settled": F.col("component") == F.col("settled"), "one": posting}
    )
    left, right = F.col("one"), F.col("other")
    index_side = (
        candidate_postings.filter(passes_candidate_filters(left, left, threshold))
        .withColumn(
            "meets",
            F.explode(F.array_distinct(F.array(F.lit(False), ~in_largest_component))),
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)))
        .select("shingle", F.col("meets").alias("is_settled"), "salt", left)
    )
    probe_side = candidate_postings.select(
        "shingle",
        in_largest_component,
        F.pmod(F.xxhash64(left), "n_salts").alias("salt"),
        left.alias("other"),
    )

    # The join fans out after this shuffle, so keep Spark from coalescing its small input partitions.
    join_keys = ["shingle", "is_settled", "salt"]
    n_partitions = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needs_verification = (left["component"] != right["component"]) & (
        left["block"] != right["block"]
    )
    directed_pairs = [
        F.struct(
            src["group"],
            src["component"],
            src["block"],
            dst["block"].alias("other_block"),
        )
        for src, dst in ((left, right), (right, left))
    ]
    return (
        index_side.repartition(n_partitions, *join_keys)
        .join(probe_side.hint("merge"), join_keys)
        .filter(
            needs_verification
            & (left["size"] <= right["size"])
            & passes_candidate_filters(left, right, threshold)
        )
        .select(F.inline(F.array(directed_pairs)))
        .toDF("group", "component", "block", "other_block")
        .distinct()
    )


def join_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    all_links: bool = False,
    block_size: int = SHINGLES_PER_BLOCK,
    chunk_bytes: int = BYTES_PER_CHUNK,
) -> SimilarityJoin:
    """Link documents in ``docs`` (doc_id, text) whose shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. Connected components are always exact. By
    default, the links are only guaranteed to connect each component. With ``all_links``, they include
    every similar pair of distinct sets, which is quadratic in the size of a near-duplicate cluster.

    A null text or a text with no words has an empty set and no links. A text shorter than a shingle forms
    a single shingle, and texts are never truncated. Rows with the same id are separate members but a
    single node in the link graph. Rows with a null id are dropped. Other columns are ignored, and empty
    input gives empty results. ``block_size`` and ``chunk_bytes`` only limit the work per task.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(str(threshold))
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    prefixes = materialize_to_scratch(
        find_prefixes(docs, shingle_words, exact_threshold, chunk_bytes), "prefixes"
    )

    # Deduplicate identical sets, then group them by size and prefix. The smallest id is the representative.
    shared_prefixes = prefixes.filter(F.size("prefix") > 0)
    group_hash = F.xxhash64("size", "n_unique", "prefix")
    sets = shared_prefixes.groupBy("digest", "size", group_hash.alias("shape")).agg(
        F.min("doc_id").alias("set_id")
    )
    sets = materialize_to_scratch(sets, "distinct-sets")
    members = prefixes.join(
        broadcast_if_small(sets.select("digest", "set_id")), "digest", "left"
    ).select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("set_id", "doc_id").alias("set_id"),
    )
    group_cost = F.sum(F.greatest("size", F.lit(MIN_DOC_COST))).alias("group_charge")
    groups = materialize_to_scratch(
        sets.groupBy("shape").agg(F.min("set_id").alias("first_set"), group_cost),
        "groups",
    )
    postings = (
        shared_prefixes.select(
            group_hash.alias("group"),
            F.col("doc_id").alias("first_set"),
            "size",
            "n_unique",
            "prefix",
        )
        .join(
            broadcast_if_small(groups.withColumnRenamed("shape", "group")),
            ["group", "first_set"],
        )
        .select("*", F.posexplode("prefix").alias("place", "shingle"))
        .withColumn("position", F.col("n_unique") + F.col("place"))
        .select("shingle", "group", "group_charge", "size", "position")
    )
    set_groups = sets.select(
        F.col("set_id").alias("doc_id"), F.col("shape").alias("group")
    )
    blocks = materialize_to_scratch(
        pack_into_blocks(set_groups, postings, exact_threshold, block_size), "blocks"
    )

    # First pass: verify each block plus the representatives of its guests, which connect a cluster's blocks.
    representatives = groups.select(
        F.col("shape").alias("guest"), F.col("first_set").alias("doc_id")
    )
    block_leaders = blocks.select("block", F.explode("guests").alias("guest"))
    block_leaders = block_leaders.join(broadcast_if_small(representatives), "guest")
    tiles = (
        blocks.unionByName(block_leaders, allowMissingColumns=True)
        .groupBy(F.col("block").alias("tile"))
        .agg(F.collect_set("doc_id").alias("doc_ids"))
        .filter(F.size("doc_ids") > 1)
        .select("tile", F.explode("doc_ids").alias("doc_id"))
    )
    links = verify_tiles(docs, tiles, shingle_words, exact_threshold, all_links)
    components = find_connected_components(
        links.select("doc_id", "root").distinct().checkpoint(), "doc_id"
    )

    # Second pass: find candidate group pairs, expand them, and verify the two-block tiles that contain them.
    unit_keys = ["group", "component", "block"]
    component_id = F.col("doc_id") if all_links else F.coalesce("root", "doc_id")
    assignments = blocks.join(components, "doc_id", "left").withColumn(
        "component", component_id
    )
    assignments = materialize_to_scratch(assignments, "units")
    candidates = find_candidate_blocks(
        assignments.select(unit_keys).distinct().join(postings, "group"),
        exact_threshold,
    )
    tile_id = F.xxhash64(
        F.least("block", "other_block"), F.greatest("block", "other_block")
    )
    tiles = assignments.join(candidates, unit_keys).select(
        tile_id.alias("tile"), "doc_id"
    )
    second_pass_links = verify_tiles(
        docs, tiles, shingle_words, exact_threshold, all_links
    )

    # Rows with the same id can have different sets, which are connected through that id.
    duplicate_edges = members.filter(F.col("set_id") < F.col("doc_id")).select(
        "doc_id", F.col("set_id").alias("root")
    )
    edges = components.unionByName(second_pass_links.drop("jaccard")).unionByName(
        duplicate_edges
    )
    components = find_connected_components(edges.distinct().checkpoint(), "doc_id")
    return SimilarityJoin(
        members, links.unionByName(second_pass_links).distinct(), components
    )


def count_links(result: SimilarityJoin) -> DataFrame:
    """Return each member's doc_id and ``n_links``, its number of similar members. Requires ``all_links``."""
    sizes = materialize_to_scratch(
        result.members.groupBy("set_id").agg(F.count("*").alias("n_members")),
        "set-sizes",
    )
    links = result.links.select("doc_id", "root")
    symmetric_links = links.union(links.select("root", "doc_id")).toDF("own", "set_id")
    totals = (
        symmetric_links.join(sizes, "set_id")
        .select(F.col("own").alias("set_id"), "n_members")
        .unionByName(sizes)
        .groupBy("set_id")
        .agg((F.sum("n_members") - 1).alias("n_links"))
    )
    return result.members.join(
        materialize_to_scratch(totals, "link-counts"), "set_id"
    ).select("doc_id", "n_links")


def jaccard_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its connected component."""
    result = join_similar(
        spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words, threshold
    )
    return result.members.join(result.components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )
