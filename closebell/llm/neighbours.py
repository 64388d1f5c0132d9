"""Approximate maximum inner product search over embeddings, using a permutation index.

Each vector is represented by the ranked list of its nearest pivots (Chavez et al., 2008) and is added,
with that rank, to each of those pivots' inverted files (Amato et al., 2014). A query scans the inverted
files of its own nearest pivots to compute its Spearman footrule distance to every vector. The closest
candidates are then reranked by exact inner product.

The index is also partitioned by pivot. Each vector belongs to the cell of its nearest pivot (``home`` in
column and field names). Cells are ordered so that similar pivots are adjacent, then divided into
equal-sized shards, so a skewed cell spans several shards. A query probes only the cells of its nearest
pivots. The number of cells needed depends on the data, so it is calibrated against a brute-force search
on a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.partitioning import broadcast_if_small
from closebell.sources.folders import materialize_to_scratch

# The default pivot count is sqrt(index size), clamped to these bounds. Pivot ids must fit in 16 bits.
MIN_PIVOTS, MAX_PIVOTS = 2_048, 16_384
PRODUCTS_PER_SLICE = 2 << 20
# Minimum number of candidates per requested result, both when probing cells and when reranking a shard.
CANDIDATES_PER_RESULT = 5
NO_LIMITS = (math.inf, math.inf)
# Reranking continues down to this fraction of the lowest approximate score in the current top k, and to
# at least twice that result's depth in the candidate list.
CANDIDATE_SCORE_MARGIN = 0.85

RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-norm pivots and one entry (vec_id, vector, permutation) per valid vector.

    ``entries`` is materialized. ``home_sizes`` holds the number of entries in each pivot's cell.
    """

    pivots: np.ndarray
    prefix_length: int
    entries: DataFrame
    home_sizes: np.ndarray


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return (vec_id, vector) rows, dropping null ids and null, zero or non-finite vectors."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return embeddings.filter(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    ).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def iter_matrix_slices(list_array: pa.Array, n_columns: int) -> Iterator[np.ndarray]:
    """Yield float64 matrix slices, sized to bound the memory of a product with ``n_columns`` vectors."""
    n_rows = max(1, PRODUCTS_PER_SLICE // n_columns)
    for offset in range(0, len(list_array), n_rows):
        yield to_matrix(list_array.slice(offset, n_rows)).astype(np.float64)


def order_pivots_by_similarity(pivots: np.ndarray) -> np.ndarray:
    """Place similar pivots together by recursively bisecting along the axis between two distant pivots."""
    if len(pivots) <= 2:
        return pivots
    endpoint_a = pivots[np.argmin(pivots @ pivots[0])]
    endpoint_b = pivots[np.argmin(pivots @ endpoint_a)]
    halves = np.array_split(pivots[np.argsort(pivots @ (endpoint_a - endpoint_b))], 2)
    return np.concatenate([order_pivots_by_similarity(half) for half in halves])


def add_permutations(
    vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    """Add a ``permutation`` column listing each vector's nearest pivots by angle, nearest first.

    Vectors whose dimension differs from the pivots' are dropped. Rows are deduplicated by id, keeping
    the lexicographically largest vector.
    """
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<smallint>")
    def find_nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for vector_slice in iter_matrix_slices(batch, len(broadcast_pivots.value)):
                distances = -vector_slice @ broadcast_pivots.value.T
                nearest = np.argpartition(distances, prefix_length - 1)[
                    :, :prefix_length
                ]
                order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
                prefixes = (
                    np.take_along_axis(nearest, order, axis=1).astype(np.int16).ravel()
                )
                offsets = np.arange(0, len(prefixes) + 1, prefix_length, dtype=np.int32)
                yield pa.ListArray.from_arrays(offsets, prefixes)

    same_dim_vectors = vectors.filter(F.size("vector") == pivots.shape[1])
    deduplicated = same_dim_vectors.groupBy("vec_id").agg(
        F.max("vector").alias("vector")
    )
    return deduplicated.withColumn("permutation", find_nearest_pivots("vector"))


def build_index(
    embeddings: DataFrame, n_pivots: int | None = None, prefix_length: int = 128
) -> PermutationIndex:
    """Index the valid vectors in ``embeddings`` (vec_id, embedding). All must have the same dimension.

    The pivots are at most ``n_pivots`` distinct vectors, sampled by a hash of the id.
    """
    if n_pivots and n_pivots > MAX_PIVOTS:
        raise ValueError(f"an index has at most {MAX_PIVOTS} pivots")
    vectors = filter_valid_vectors(embeddings)
    dim = F.size("vector")
    n_vectors, min_dim, max_dim = vectors.agg(
        F.count("*"), F.min(dim), F.max(dim)
    ).first()
    if min_dim != max_dim:
        raise ValueError(
            f"vectors of lengths {min_dim} and {max_dim} cannot share an index"
        )
    n_pivots = n_pivots or min(max(math.isqrt(n_vectors), MIN_PIVOTS), MAX_PIVOTS)
    if not n_vectors:
        pivots = np.ones((1, 1))
    else:
        # Pre-filter to about twice the sample size so that each task does not send a full sample.
        id_hash = F.xxhash64("vec_id")
        is_candidate = F.pmod(id_hash, n_vectors) < 2 * n_pivots
        sample = (
            vectors.filter(is_candidate)
            .orderBy(id_hash, "vector")
            .limit(n_pivots)
            .toArrow()
        )
        pivots = np.unique(to_matrix(sample["vector"]).astype(np.float64), axis=0)
        pivots /= np.abs(pivots).max(axis=1, keepdims=True)
        pivots = order_pivots_by_similarity(
            pivots / np.linalg.norm(pivots, axis=1, keepdims=True)
        )
    prefix_length = min(prefix_length, len(pivots))
    entries = materialize_to_scratch(
        add_permutations(vectors, pivots, prefix_length), "permutation-index"
    )
    counts = entries.groupBy(F.col("permutation")[0].alias("home")).count().toArrow()
    cell_sizes = np.zeros(len(pivots), np.int64)
    cell_sizes[counts["home"].to_numpy()] = counts["count"].to_numpy()
    return PermutationIndex(pivots, prefix_length, entries, cell_sizes)


def rank_pivots(
    queries: np.ndarray, pivots: np.ndarray, cell_sizes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pivot's 1-based rank by angle and its distance ratio, for every query.

    The ratio is the pivot's cosine distance divided by the smallest radius that covers enough candidates.
    """
    queries = queries / np.abs(queries).max(axis=1, keepdims=True)
    distances = (
        1 - (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ pivots.T
    ).clip(1e-12)
    order = np.argsort(distances)
    cutoff = (np.cumsum(cell_sizes[order], axis=1) <= CANDIDATES_PER_RESULT * k).sum(
        axis=1, keepdims=True
    )
    radius = np.take_along_axis(
        distances, np.take_along_axis(order, cutoff.clip(max=len(pivots) - 1), 1), 1
    )
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(1, len(pivots) + 1), 1)
    return ranks, distances / radius


def fit_probe_limits(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    n_trials: int,
) -> tuple[float, float]:
    """Estimate the pivot rank and distance ratio limits that cover ``target_recall`` of the true top k.

    The rank limit bounds probing in dense regions, and the ratio limit bounds it at the edge of a small
    cluster. The ground truth comes from a single brute-force scan for at most ``n_trials`` queries
    (vec_id, vector), sampled by a hash of the id. Each task emits only its local top k per query.
    """
    sample = (
        queries.select("vec_id", "vector")
        .orderBy(F.xxhash64("vec_id"))
        .limit(n_trials)
        .toArrow()
    )
    if not len(sample):
        return NO_LIMITS
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = to_matrix(sample["vector"]).astype(np.float64)

    def find_local_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = np.full((len(query_ids), k), -np.inf)
        cells = np.zeros((len(query_ids), k), np.int16)
        for batch in filter(len, batches):
            batch_scores = query_vectors @ to_matrix(batch["vector"]).T
            batch_scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            scores = np.hstack([scores, batch_scores])
            cells = np.hstack(
                [cells, np.broadcast_to(batch["home"].to_numpy(), batch_scores.shape)]
            )
            top_k = np.argpartition(-scores, k - 1)[:, :k]
            scores = np.take_along_axis(scores, top_k, 1)
            cells = np.take_along_axis(cells, top_k, 1)
        valid = scores > -np.inf
        yield pa.record_batch(
            {
                "trial": np.nonzero(valid)[0],
                "home": cells[valid],
                "score": scores[valid],
            }
        )

    rank_window = Window.partitionBy("trial").orderBy(F.desc("score"), "home")
    ground_truth = (
        index.entries.select("vec_id", "vector", F.col("permutation")[0].alias("home"))
        .mapInArrow(find_local_top_k, "trial long, home smallint, score double")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .toArrow()
    )
    if not len(ground_truth):
        return NO_LIMITS
    true_cells = ground_truth["trial"].to_numpy(), ground_truth["home"].to_numpy()
    metrics = rank_pivots(query_vectors, index.pivots, index.home_sizes, k)
    return tuple(
        float(np.quantile(m[true_cells], (1 + target_recall) / 2, method="higher"))
        for m in metrics
    )


def entry_shard_id(index: PermutationIndex, shard_size: int) -> Column:
    """Return an entry's shard id, hashing its vec_id to a position within its cell's range of the index."""
    cell = F.col("permutation")[0]
    sizes = index.home_sizes
    starts = np.cumsum(index.home_sizes) - index.home_sizes
    size, start = (
        F.from_json(F.lit(str(arr.tolist())), "array<long>")[cell]
        for arr in (sizes, starts)
    )
    return F.floor((start + F.pmod(F.xxhash64("vec_id"), size)) / shard_size)


def route_queries(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    limits: tuple[float, float],
    shard_size: int,
) -> DataFrame:
    """Add the cells each query probes (``homes``, a bitmask) and their ``n_candidates`` and ``shards``.

    A query probes the cells within both ``limits``, plus additional cells if those hold too few vectors.
    """
    broadcast_cells = queries.sparkSession.sparkContext.broadcast(
        (index.pivots, index.home_sizes)
    )

    def compute_routes(
        vectors: np.ndarray, pivots: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        ranks, ratios = rank_pivots(vectors, pivots, sizes, k)
        is_probed = ((ratios <= 1) | (ranks <= limits[0]) & (ratios <= limits[1])) & (
            sizes > 0
        )

        # A cell spans consecutive shards. Skip the first if the query's previous cell already covers it.
        query_idx, cells = np.nonzero(is_probed)
        ends = np.cumsum(sizes)[cells]
        first_shards = (ends - sizes[cells]) // shard_size
        last_shards = (ends - 1) // shard_size
        first_shards += (np.diff(query_idx, prepend=-1) == 0) & (
            first_shards == np.roll(last_shards, 1)
        )
        n_shards = last_shards + 1 - first_shards
        shards = np.repeat(last_shards + 1 - np.cumsum(n_shards), n_shards) + np.arange(
            n_shards.sum()
        )
        offsets = np.append(
            0, np.cumsum(np.bincount(query_idx, n_shards, len(vectors)))
        ).astype(np.int32)
        bitmasks = pa.array(map(bytes, np.packbits(is_probed, axis=1)), pa.binary())
        fields = [
            bitmasks,
            pa.array(is_probed @ sizes),
            pa.ListArray.from_arrays(offsets, shards),
        ]
        return pa.StructArray.from_arrays(fields, ["homes", "n_candidates", "shards"])

    @F.arrow_udf("homes binary, n_candidates long, shards array<long>")
    def route_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for vector_slice in iter_matrix_slices(
                batch, len(broadcast_cells.value[0])
            ):
                yield compute_routes(vector_slice, *broadcast_cells.value)

    return queries.withColumn("route", route_batches("vector")).select(
        *queries.columns, "route.*"
    )


def build_inverted_files(permutations: np.ndarray) -> np.ndarray:
    """Build all inverted files as one sorted array of postings: pivot (16 bits), row (32) and rank (16)."""
    rows, ranks = np.ogrid[: len(permutations), : permutations.shape[1]]
    return np.sort(permutations.astype(np.int64) << 48 | rows << 16 | ranks, axis=None)


def footrule_distances(
    inverted_files: np.ndarray, permutation: np.ndarray, end: int, first: int = 0
) -> np.ndarray:
    """Return the Spearman footrule distance from ``permutation`` to each row in ``[first, end)``.

    The distance is the sum of rank differences, with pivots outside a prefix ranked last. Disjoint
    prefixes of length n are therefore n(n + 1) apart, and each shared pivot subtracts 2(n - its larger
    rank). Only the postings for the permutation's own pivots and the requested rows are read.
    """
    length = len(permutation)
    pivot_keys = permutation.astype(np.int64) << 48
    starts, stops = (
        np.searchsorted(inverted_files, pivot_keys | row << 16) for row in (first, end)
    )
    postings = np.concatenate(
        [
            inverted_files[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
    )
    query_ranks = np.repeat(np.arange(length, dtype=np.int16), stops - starts)
    overlap_weights = length - np.maximum(postings.astype(np.int16), query_ranks)
    postings >>= 16
    postings &= 0xFFFFFFFF
    postings -= first
    return length * (length + 1) - 2 * np.bincount(
        postings, overlap_weights, end - first
    )


def rerank(
    ids: np.ndarray,
    vectors: np.ndarray,
    query: np.ndarray,
    approx_scores: np.ndarray,
    k: int,
    n_candidates: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rerank candidates by exact inner product and return the top k ids and scores.

    Rows with positive ``approx_scores`` are evaluated in descending order. After the first
    ``n_candidates``, the depth adapts to the results, so the search goes deeper where permutations
    discriminate poorly, such as when a dense cluster of near-duplicates contains or outranks the true
    neighbours. Rows with tied approximate scores are evaluated together, so row order does not matter.
    """
    is_pending = approx_scores > 0
    thresholds = np.sort(approx_scores[is_pending])
    top_rows = np.empty(0, np.intp)
    scores = np.empty(0)
    n_scored = 0
    while n_scored < min(n_candidates, len(thresholds)):
        batch = np.flatnonzero(
            is_pending
            & (approx_scores >= thresholds[max(0, len(thresholds) - n_candidates)])
        )
        is_pending[batch], n_scored = False, n_scored + len(batch)
        rows = np.append(top_rows, batch)
        scores = np.append(scores, np.einsum("ij,j->i", vectors[batch], query))
        top_k = np.flatnonzero(
            scores >= (np.partition(scores, -k)[-k] if len(scores) > k else -np.inf)
        )
        top_k = top_k[np.lexsort((ids[rows[top_k]], -scores[top_k]))[:k]]
        top_rows, scores = rows[top_k], scores[top_k]
        cutoff = approx_scores[top_rows].min()
        depth, n_in_margin = len(thresholds) - np.searchsorted(
            thresholds, [cutoff, CANDIDATE_SCORE_MARGIN * cutoff]
        )
        n_candidates = max(2 * depth, n_in_margin)
    return ids[top_rows], scores


def search_in_shard(
    shard: pa.Table, query_block: pa.Table, k: int, exact: bool
) -> pa.Table:
    """Return the shard's top k entries for each routed query in the block, as ``RESULTS_SCHEMA`` rows.

    Entries are sorted by cell, and a query scans only the range from its first probed cell to its last.
    Probing a single small cell is therefore cheap regardless of shard size.
    """
    if not len(shard) or not len(query_block):
        return RESULTS_SCHEMA.empty_table()
    shard = shard.take(pc.sort_indices(pc.list_element(shard["permutation"], 0)))
    ids = shard["vec_id"].to_numpy()
    vectors = to_matrix(shard["vector"]).astype(np.float64)
    permutations = to_matrix(shard["permutation"])
    inverted_files = build_inverted_files(permutations)
    cells, starts, sizes = np.unique(
        permutations[:, 0], return_index=True, return_counts=True
    )
    squared_norms = (vectors * vectors).sum(axis=1).clip(np.finfo(float).tiny)
    n_candidates = len(ids) if exact else CANDIDATES_PER_RESULT * k

    results = []
    query_ids = query_block["vec_id"].to_numpy()
    query_vectors = to_matrix(query_block["vector"]).astype(np.float64)
    for query_id, query, permutation, bitmask in zip(
        query_ids,
        query_vectors,
        to_matrix(query_block["permutation"]),
        query_block["homes"].to_pylist(),
    ):
        is_probed = np.unpackbits(np.frombuffer(bitmask, np.uint8))[cells]
        # A cell that spans several shards may have no entries in this one.
        low, high = np.flatnonzero(is_probed)[[0, -1]] if is_probed.any() else (0, 0)
        span = slice(int(starts[low]), int(starts[high] + sizes[high]))
        is_candidate = np.repeat(is_probed[low : high + 1], sizes[low : high + 1]) & (
            ids[span] != query_id
        )
        # Footrule similarity depends only on angles and grows roughly as the squared cosine, so
        # scale it by the squared norm to account for vector magnitude in the inner product.
        max_distance = len(permutation) * (len(permutation) + 1)
        similarity = (
            max_distance
            + 1
            - footrule_distances(inverted_files, permutation, span.stop, span.start)
        )
        approx_scores = similarity * squared_norms[span] * is_candidate
        neighbour_ids, scores = rerank(
            ids[span], vectors[span], query, approx_scores, k, n_candidates
        )
        results.append((np.full(len(neighbour_ids), query_id), neighbour_ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=RESULTS_SCHEMA
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    shard_size: int = 16_384,
    exact: bool = False,
    target_recall: float = 0.98,
    n_trials: int = 256,
) -> DataFrame:
    """Search for the top k neighbours by inner product for each row of ``queries`` (vec_id, embedding).

    Returns query_id, rank (1-based), vec_id and score (the exact inner product in double precision).
    Ties are broken by ascending id, and a query never matches its own id. The number of probed cells is
    calibrated to cover ``target_recall`` of the true neighbours on a sample of at most ``n_trials``
    queries. The queries routed to a shard are split into blocks, and each task searches one shard for one
    block; both are limited to roughly ``shard_size`` vectors. With ``exact``, every vector is reranked,
    so no neighbour is missed.

    Invalid vectors (see ``filter_valid_vectors``) are excluded as both queries and candidates. Raises
    ValueError if a query's dimension differs from the index's. Other columns are ignored, and the result
    is empty if there are no queries or no candidates.
    """
    dim_matches = F.size("vector") == index.pivots.shape[1]
    n_vectors = int(index.home_sizes.sum())
    if n_vectors and not filter_valid_vectors(queries).filter(~dim_matches).isEmpty():
        raise ValueError(
            f"the index takes only queries of length {index.pivots.shape[1]}"
        )
    encoded_queries = add_permutations(
        filter_valid_vectors(queries), index.pivots, index.prefix_length
    )
    limits = (
        NO_LIMITS
        if exact
        else fit_probe_limits(index, encoded_queries, k, target_recall, n_trials)
    )
    routed = route_queries(index, encoded_queries, k, limits, shard_size)
    probes = (
        materialize_to_scratch(routed, "routed-queries")
        .withColumn("shard", F.explode("shards"))
        .drop("shards")
    )

    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    min_blocks = max(1, n_cores // max(1, math.ceil(n_vectors / shard_size)))
    n_blocks = F.greatest(F.ceil(F.count("*") / shard_size), F.lit(min_blocks)).alias(
        "n_blocks"
    )
    block_counts = broadcast_if_small(
        materialize_to_scratch(probes.groupBy("shard").agg(n_blocks), "shard-demand")
    )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return search_in_shard(shard, query_block, k, exact)

    shards = (
        index.entries.withColumn("shard", entry_shard_id(index, shard_size))
        .join(block_counts, "shard")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("shard", "block", "vec_id", "vector", "permutation")
    )
    query_blocks = (
        probes.join(block_counts, "shard")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "n_blocks"))
        .select("shard", "block", "vec_id", "vector", "permutation", "homes")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        shards.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    query_every: int = 20,
    k: int = 20,
    exact: bool = False,
) -> DataFrame:
    """Index all embeddings and find the neighbours of each row whose id is divisible by ``query_every``.

    The inner product requires equal dimensions, so vectors are indexed and searched per dimension.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    dims = (
        filter_valid_vectors(embeddings).select(F.size("vector")).distinct().collect()
    )

    results = None
    for (dim,) in dims or [(1,)]:
        subset = embeddings.filter(F.size("embedding") == dim)
        matches = search(
            build_index(subset),
            subset.filter(F.col("vec_id") % query_every == 0),
            k,
            exact=exact,
        )
        results = matches if results is None else results.unionByName(matches)
    return results
