"""SimHash fingerprints (Charikar, 2002) and Hamming radius search.

Each fingerprint bit is a majority vote over a bag of shingle hashes, so the Hamming distance between two
fingerprints grows with the angle between their bags. Votes are additive, so a sliding window needs only
one running sum.

The search uses multi-index hashing (Norouzi et al., 2012). Fingerprints are split into blocks, and the
radius is divided among them. Two fingerprints within the radius must be within the per-block radius in
at least one block, so an equi-join on bit-flipped variants of the blocks finds every match.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.partitioning import broadcast_if_small
from closebell.sources.folders import materialize_to_scratch

N_BLOCKS, BLOCK_BITS = 5, 12
N_BITS = N_BLOCKS * BLOCK_BITS


class PackedBitCounters:
    """Per-bit vote counters for bags of up to ``max_shingles`` shingles, packed into longs.

    Each long counts hash bits spaced one counter width apart, so one shift and one mask extract all its
    votes, and one addition tests them for a majority. Using one expression per bit would generate so much
    code that compiling it puts executors under memory pressure.
    """

    def __init__(self, max_shingles: int) -> None:
        self.width = max_shingles.bit_length()
        usable_bits = 63 // self.width * self.width
        # One mask per long, keyed by the first hash bit it counts. Selects the lowest bit of each counter.
        self.masks = {
            offset: sum(
                1 << bit - offset
                for bit in range(offset, min(start + usable_bits, N_BITS), self.width)
            )
            for start in range(0, N_BITS, usable_bits)
            for offset in range(start, min(start + self.width, N_BITS))
        }

    def cast(self, hash_col: str) -> dict[str, Column]:
        """Return the bits of one shingle hash as packed vote columns, with ``n_votes`` set to 1."""
        votes = {
            f"votes_{offset}": F.shiftright(hash_col, offset).bitwiseAND(
                F.lit(mask).cast("long")
            )
            for offset, mask in self.masks.items()
        }
        return {"n_votes": F.lit(1), **votes}

    def fingerprint(self) -> Column:
        """Build the fingerprint from the summed votes, setting each bit that has a strict majority."""
        # Adding the bias sets a counter's top bit if and only if its count is a majority.
        top_bit = self.width - 1
        bias = (1 << top_bit) - 1 - F.shiftright(F.col("n_votes").cast("long"), 1)
        fingerprint = F.lit(0)
        for offset, mask in self.masks.items():
            majority_bits = F.shiftright(
                F.col(f"votes_{offset}") + bias * mask, top_bit
            ).bitwiseAND(mask)
            fingerprint = fingerprint.bitwiseOR(F.shiftleft(majority_bits, offset))
        return fingerprint.alias("fingerprint")


def hamming_radius_for_cosine(cosine: float, miss_rate: float) -> int:
    """Return the smallest Hamming radius whose false negative rate at ``cosine`` is at most ``miss_rate``."""
    p_flip = math.acos(cosine) / math.pi
    pmf = (
        math.comb(N_BITS, n) * p_flip**n * (1 - p_flip) ** (N_BITS - n)
        for n in range(N_BITS)
    )
    return sum(cdf < 1 - miss_rate for cdf in accumulate(pmf))


def add_block_keys(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Explode to one row per ``block_key``: a block index plus a bit variant within that block's radius."""
    flip_masks = [
        block << BLOCK_BITS | mask
        for block in range(N_BLOCKS)
        for mask in range(1 << BLOCK_BITS)
        if mask.bit_count() <= (radius - block) // N_BLOCKS
    ]
    block_expr = f"shiftright(fingerprint, shiftright(flip, {BLOCK_BITS}) * {BLOCK_BITS}) & {2**BLOCK_BITS - 1}"
    exploded = fingerprints.withColumn(
        "flip", F.explode(F.from_json(F.lit(str(flip_masks)), "array<int>"))
    )
    return exploded.withColumn("block_key", F.expr(f"flip ^ ({block_expr})")).drop(
        "flip"
    )


def join_within_radius(
    queries: DataFrame, indexed: DataFrame, on: list[str], radius: int
) -> DataFrame:
    """Join rows that match on the ``on`` columns and whose ``fingerprint`` differs in at most ``radius`` bits.

    Each pair is returned once, with the other columns of both sides. Query fingerprints are deduplicated
    before the lookup, and the index holds only one row per block. Null keys never match.
    """
    join_keys = [*on, "fingerprint"]
    queries = materialize_to_scratch(queries, "fingerprints")
    index = add_block_keys(indexed, N_BLOCKS - 1).withColumnRenamed(
        "fingerprint", "indexed_fingerprint"
    )

    # Rows are exploded after this shuffle, so fix the partition count to stop AQE coalescing small partitions.
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matches = (
        add_block_keys(
            queries.select(join_keys)
            .distinct()
            .repartition(n_partitions, "fingerprint"),
            radius,
        )
        .join(
            broadcast_if_small(materialize_to_scratch(index, "hamming-index")),
            [*on, "block_key"],
        )
        .filter(
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("indexed_fingerprint")))
            <= radius
        )
        .select(indexed.columns)
        .distinct()
    )
    return queries.join(
        broadcast_if_small(materialize_to_scratch(matches, "near-fingerprints")),
        join_keys,
    ).drop("fingerprint")
