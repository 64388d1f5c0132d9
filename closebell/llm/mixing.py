"""Resample a corpus to target source weights using pivotal sampling (dependent rounding).

With a sampling rate of 1.4, each document in a source gets one copy, and a second with probability
0.4. Independent Bernoulli sampling would miss the target by many documents. The pivotal method
(Deville and Tillé, 1998; Srinivasan, 2001) instead pairs two undecided documents and randomly shifts
probability between them, preserving their expected word counts, until one reaches 0 or 1. The other
moves up a reduction tree, so only one document per source is left to round.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.partitioning import add_first_position, number_rows
from closebell.sources.folders import new_scratch_path, materialize_to_scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_SOURCES = 100_000
REPEATS_PER_RUN = 10_000


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weights = F.lit([float(weight) for weight in cycle])
    return sources.select(
        "source", weights[(F.col("position") - 1) % len(cycle)].alias("weight")
    )


def allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target``: each source's weighted share of the budget, capped at source_size * max_copies.

    Any excess over a cap is redistributed among the uncapped sources until none exceeds its cap.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)).alias("full_words"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        n_capped = totals.n_full
        words_per_weight = max(
            words_per_weight, (budget - totals.full_words) / totals.open_weight
        )


def duel(state: Column, challenger: Column) -> Column:
    """Run one pivotal step: round one of two documents and carry the other forward as the residual.

    A document's ``mass`` is its size times the probability of an extra copy. The winner receives the
    combined mass, capped at its size. The win probability preserves both documents' expected mass.
    """
    current = state["residual"]
    total_mass = current["mass"] + challenger["mass"]
    upper = F.least(current["size"], total_mass)
    lower = F.greatest(total_mass - challenger["size"], F.lit(0.0))
    current_wins = challenger["draw"] * (upper - lower) < current["mass"] - lower
    winner = F.when(current_wins, current).otherwise(challenger)
    loser = F.when(current_wins, challenger).otherwise(current)

    surplus = total_mass - winner["size"]
    decided = F.when(
        surplus >= 0, winner.withField("mass", winner["size"].cast("double"))
    ).otherwise(loser.withField("mass", F.lit(0.0)))
    residual = F.when(surplus >= 0, loser.withField("mass", surplus)).otherwise(
        winner.withField("mass", total_mass)
    )
    return F.struct(
        residual.alias("residual"),
        F.array_append(state["decided"], decided).alias("decided"),
    )


def tree_pivotal_sample(
    leaves: DataFrame, n_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Run pivotal sampling per source and ``node``, then tree-reduce the residuals, fan_in nodes at a time.

    Returns (source_key, row, size, mass). Mass is 0 or size for all but at most one row per source.
    """
    columns = ["source_key", "row", "size", "mass"]
    undecided = leaves
    decided_by_level = []
    n_nodes = n_leaves
    while True:
        row_hash = F.xxhash64(
            "row", "source_key", F.lit(seed), F.lit(len(decided_by_level))
        )
        uniform_draw = F.shiftrightunsigned(row_hash, 11) / 2**53
        candidates = F.col("entrants")
        initial_state = F.struct(
            candidates[0].alias("residual"), F.slice(candidates, 1, 0).alias("decided")
        )
        nodes = (
            undecided.withColumn("draw", uniform_draw)
            .groupBy("source_key", "node")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("row", "size", "mass", "draw"))
                ).alias("entrants")
            )
            .withColumn(
                "outcome",
                F.aggregate(
                    F.slice(candidates, 2, F.size(candidates)), initial_state, duel
                ),
            )
            .select("source_key", "node", "outcome.*")
            .checkpoint()
        )
        decided_by_level.append(nodes.select("source_key", F.inline("decided")))
        undecided = nodes.select(
            "source_key", F.floor(F.col("node") / fan_in).alias("node"), "residual.*"
        )
        if n_nodes <= 1:
            break
        n_nodes = math.ceil(n_nodes / fan_in)

    rounded = undecided.select(columns)
    for level_df in decided_by_level:
        rounded = rounded.unionByName(level_df.select(columns))
    return rounded


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    fan_in: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that word counts per source follow the target weights.

    ``weights`` has the columns source and weight. The budget is ``budget_share`` times the corpus word
    count. Returns doc_id, size (in words), source_size, target (the source's target word count), taken
    (size times copies), source and copies for every row. Rows that share an id are distinguished by
    text_hash (xxhash64) and repeat_no, which numbers duplicate rows from 1. Each source's final residual
    is rounded to the nearest whole copy, so the source is within half a document of its target.
    The result is deterministic for given rows and seed, regardless of row order or partitioning.

    Null is a valid source and a valid id. Every row is rounded separately, including duplicates.
    Null text has zero words, and long texts are never truncated. A source without a positive weight
    gets no copies, and a source listed twice uses the larger weight. Other columns are ignored, and
    empty input produces an empty plan.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    scratch_path = new_scratch_path(docs.sparkSession, "source-targets")

    # Structs with null fields compare equal, which makes this join key null-safe.
    source_key = F.struct("source").alias("source_key")
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    start = F.col("first")
    n_rows = F.col("n_rows")
    one = F.lit(1).cast("long")
    doc_sizes = (
        docs.groupBy(source_key, "doc_id", F.xxhash64("text").alias("text_hash"))
        .agg(F.max(n_words).cast("long").alias("size"), F.count("*").alias("n_rows"))
        .withColumn("first", F.explode(F.sequence(one, n_rows, one * REPEATS_PER_RUN)))
        .withColumn(
            "repeat_no",
            F.explode(F.sequence(start, F.least(start + REPEATS_PER_RUN - 1, n_rows))),
        )
        .select(
            "source_key",
            F.struct("doc_id", "text_hash", "repeat_no").alias("row"),
            "size",
        )
        .checkpoint()
    )

    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = (
        doc_sizes.groupBy("source_key")
        .agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / fan_in).alias("n_leaves"),
        )
        .join(
            weights.groupBy(source_key).agg(F.max(weight).alias("weight")),
            "source_key",
            "left",
        )
        .fillna(0.0, ["weight"])
        .checkpoint()
    )
    n_sources, corpus_size, n_leaves = sources.agg(
        F.count("*"), F.sum("source_size"), F.max("n_leaves")
    ).first()
    targets = allocate_budget(
        sources, budget_share * (corpus_size or 0), max_copies
    ).withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    # Materialize the targets so Spark can split a skewed join when they are too large to broadcast.
    targets.write.parquet(scratch_path)
    targets = docs.sparkSession.read.schema(targets.schema).parquet(scratch_path)
    if n_sources <= MAX_BROADCAST_SOURCES:
        targets = F.broadcast(targets)

    rate = F.col("rate")
    leaves = doc_sizes.join(targets, "source_key").withColumns(
        {
            "mass": F.col("size") * (rate - F.floor(rate)),
            "node": F.pmod(F.xxhash64("row", F.lit(seed)), "n_leaves"),
        }
    )
    copies = F.floor(rate) + (2 * F.col("mass") > F.col("size")).cast("int")
    return (
        tree_pivotal_sample(leaves, n_leaves or 1, fan_in, seed)
        .join(targets, "source_key")
        .select(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            "source_key.source",
            copies.cast("int").alias("copies"),
            "row.text_hash",
            "row.repeat_no",
        )
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate or drop each row according to the plan. Copies keep all columns, including the id.

    Rows with the same id, source and text are ordered by their other columns and numbered as in the plan.
    """
    plan = plan.select(
        F.struct("doc_id", "source", "text_hash").alias("key"), "repeat_no", "copies"
    )
    plan = materialize_to_scratch(plan, "mix-plan")
    join_key = F.struct(
        "doc_id", "source", F.xxhash64("text").alias("text_hash")
    ).alias("key")
    rows = docs.select(
        join_key, F.struct("*").alias("row"), F.lit(1).cast("long").alias("repeat_no")
    )

    duplicate_keys = plan.filter(F.col("repeat_no") == 2).select("key")
    if not duplicate_keys.isEmpty():
        # Use a unique row id as the final tiebreaker so identical rows are spread across tasks.
        duplicates = rows.join(duplicate_keys, "key", "left_semi")
        duplicates = materialize_to_scratch(
            duplicates.withColumn("stored_no", F.monotonically_increasing_id()),
            "repeats",
        )
        sort_keys = ["key", F.xxhash64(F.to_json("row")), "stored_no"]
        numbered = add_first_position(number_rows(duplicates, sort_keys), ["key"])
        numbered = numbered.select(
            "key", "row", F.col("position") - F.col("first_position") + 1
        )
        rows = rows.join(duplicate_keys, "key", "left_anti").union(numbered)
    return (
        rows.join(plan.filter(F.col("copies") > 0), ["key", "repeat_no"])
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix the same size as the corpus, with source weights cycling through 5, 2, 1."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return plan_mix(docs, cyclic_weights(docs))
