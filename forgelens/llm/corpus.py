"""Corpus table readers and document transformations shared by several operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, one row per document: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``, choosing the one whose text sorts first. All columns are preserved.

    Duplicates are detected from the ids alone, so only the texts of duplicated ids are aggregated.
    """
    valid_docs = docs.filter(F.isnotnull("doc_id"))
    duplicate_ids = store(
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"),
        "repeated-ids",
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    min_row = F.min_by(F.struct("*"), text_or_empty()).alias("row")
    deduplicated = (
        _join_ids(valid_docs, duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(min_row)
        .select("row.*")
    )
    return _join_ids(valid_docs, duplicate_ids, "left_anti").union(deduplicated)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked as ``kept`` in ``decisions``, deduplicated with :func:`deduplicate_by_id`.

    Anti-joins on the dropped ids, which are the smaller set. No text is shuffled as long as they can be broadcast.
    """
    dropped_ids = docs.select("doc_id").subtract(
        decisions.filter("kept").select("doc_id")
    )
    return _join_ids(
        deduplicate_by_id(docs), store(dropped_ids, "dropped-ids"), "left_anti"
    )


def broadcast_if_small(df: DataFrame, bytes_per_row: int) -> DataFrame:
    """Broadcast ``df`` if its row count times ``bytes_per_row`` fits the limit, to avoid shuffling the corpus."""
    return F.broadcast(df) if df.count() * bytes_per_row <= MAX_BROADCAST_BYTES else df


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory, clean up its shuffle files, and read it back."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action run inside this context.

    Spark otherwise keeps them until the next garbage collection, so a multi-step job would need disk space for all
    of its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(
        broadcast_if_small(ids, bytes_per_row=16), docs["doc_id"] == ids["doc_id"], how
    )
