"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage consumes the full output of the previous stage and never truncates text. Every stage except the last
preserves the input columns, and empty input yields empty output. Null text is treated as empty, so the first stage
drops it. The second stage drops duplicate rows and rows with a null id. Exact and near deduplication keep the lowest
id, and a null source is mixed like any other source.
"""

from pyspark.sql import DataFrame, SparkSession

from forgelens.llm import exact_dedup, mixing, near_dedup, packing, quality, tokens
from forgelens.llm.corpus import filter_kept_documents, read_documents, store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return filter_kept_documents(docs, exact_dedup.find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return filter_kept_documents(docs, near_dedup.find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by their target weights, downsampling overrepresented sources."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a training sequence."""
    return packing.pack_documents(docs, tokens.default_tokenizer())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
