"""Convert raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir``
is the directory with the ``labels`` and ``benchmark`` tables. All stages except the last preserve their
input columns, regardless of name. Null texts are treated as empty, and empty input gives empty output.
Long texts are never truncated. Score and similarity thresholds are inclusive, and results are
independent of row order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm import decontamination, mixing, near_duplicates, quality, tokens
from closebell.sources.folders import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the line classifier. If there are no labels, all rows are kept."""
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.train_line_model(
        docs, labels_df.filter(~quality.is_held_out(F.col("doc_id")))
    )
    return quality.drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each duplicate group. Rows with a null ID are always kept.

    Ties on ID are broken by text, then by the remaining columns.
    """
    return near_duplicates.drop_duplicates(docs, near_duplicates.find_duplicates(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item."""
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(
        docs, decontamination.find_benchmark_passages(docs, benchmark_df)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match cyclic source weights (5, 2, 1, 5, ...; null source last).

    Sample counts are rounded independently for each duplicate row and each row with a null ID.
    """
    return mixing.mix_documents(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(docs))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token shards. Returns doc_id, start, n_tokens and token_ids."""
    out_dir = new_scratch_path(spark, "token-shards")
    tokens.write_token_shards(docs, out_dir)
    return tokens.read_token_shards(spark, out_dir)


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each to avoid recomputation after executor loss."""
    scratch_dir = new_scratch_path(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
