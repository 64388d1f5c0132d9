"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "lang": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}
SYLLABLES = "an be ca do el fi go hu in ja ké lo mi nu or pa ri so tü va".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    assign block bucket cell chunk class_id copies count digest draw end group hex item key kind label match
    n n_bytes n_tokens node offset part position prefix query_id random rank root row row_no score shard size
    sketch start target term text_hash tile total value vector weight word words
""".split()


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    sampled_words = words(seed, n_words)
    sentences = [
        " ".join(sampled_words[i : i + 10]).capitalize() + "."
        for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing values with null."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with extra columns to catch name collisions with operators' internal columns."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return spark.createDataFrame(to_arrow_table(table_name, rows)).withColumns(
        extra_columns
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the tables to a job input directory, with the same extra columns as ``make_df``."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        table = to_arrow_table(table_name, rows)
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column_name, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)
