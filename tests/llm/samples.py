"""Helpers for building small test corpora. All text in these tests is synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "kept",
    "digest",
    "blob",
    "path",
    "size",
    "slot",
    "start",
    "row",
    "hub",
    "score",
    "verdict",
    "part",
]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate random words, twelve per line. Texts with different seeds share no passages."""
    rng = Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"{word}{index}" if index in positions else original
        for index, original in enumerate(text.split())
    )


def corpus(
    spark: SparkSession, rows: list[tuple] | dict, partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding ``CLASHING_COLUMNS``."""
    rows = [
        (*row, None)[:3] for row in (rows.items() if isinstance(rows, dict) else rows)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(partitions)
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("clash")))


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffle exchanges in a DataFrame's physical plan."""
    return df._jdf.queryExecution().executedPlan().toString().count(" Exchange ")


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load the sample document texts, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(Path(data_dir, "documents.parquet")).to_pylist()
    }


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement over the sample documents and return its rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        return connection.sql(statement).fetchall()
