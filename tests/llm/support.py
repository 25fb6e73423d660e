"""DataFrame and synthetic text helpers for the corpus operator tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row node root group block segment slot score rank language host declared own license folder content time "
    "payload ids vector toxic word n class_id n_links n_rows spans line position tokens ends"
).split()


def sample_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{name}.parquet").to_pylist()


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a cached, three-partition DataFrame with extra columns that collide with internal column names."""
    df = spark.createDataFrame(rows, schema).repartition(3)
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns).cache()


def generate_text(
    seed: int, word_count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random words of three to six letters from the given alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 6))) for _ in range(word_count)
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
