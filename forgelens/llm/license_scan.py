"""Detect licenses by the digest of their canonical text.

Two texts match if they differ only in case, punctuation, whitespace, list markers, copyright lines or equivalent
spellings. Each document's full text is looked up to detect license files, and each complete paragraph and line is
looked up to detect notices embedded in other documents. A mention within a sentence does not match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    read_documents,
    store,
)
from forgelens.llm.known_licenses import TERMS, known_licenses, long_text_digests

# Word prefixes whose spelling varies between license texts, mapped to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "sublicenc": "sublicens",
    "under a ": "under the ",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_COMMENT_MARKS = r"[ \t#*/;%!<-]*+"
_COPYRIGHT_SIGN = r"(?:copyright[ :]*(?:\(c\)|©|\d{4}|[<\[])|\(c\) *\d{4}|©)"
_COPYRIGHT_LINE = rf"{_COPYRIGHT_SIGN}.*(?:\R{_COMMENT_MARKS}all rights reserved\.?$)?"
_LIST_MARK = r"\(?\d{1,2}[.)][ \t]"
_IGNORED_LINE_START = rf"(?m)^{_COMMENT_MARKS}(?:{_COPYRIGHT_LINE}|{_LIST_MARK})"


def with_canonical_text(df: DataFrame) -> DataFrame:
    """Normalize ``text`` to its canonical form, which contains only lowercase letters, digits and newlines."""
    stripped = F.regexp_replace(F.lower("text"), _IGNORED_LINE_START, "")
    respelled = reduce(
        lambda text, pair: F.regexp_replace(text, rf"\b{pair[0]}", pair[1]),
        EQUIVALENT_SPELLINGS.items(),
        F.col("text"),
    )
    # Most texts have no variant spellings, and one regex search is cheaper than running every replacement.
    has_variant = F.col("text").rlike(
        rf"(?<![a-z])(?:{'|'.join(EQUIVALENT_SPELLINGS)})"
    )
    normalized = F.replace(
        F.when(has_variant, respelled).otherwise(F.col("text")),
        F.lit("&"),
        F.lit("and"),
    )
    return df.withColumn("text", stripped).withColumn(
        "text", F.regexp_replace(normalized, r"[^a-z\n\p{L}\p{N}]+", "")
    )


def license_digests(variants: DataFrame) -> DataFrame:
    """Return the ``digest``, ``license`` and ``terms`` of each text variant, skipping any without letters or digits."""
    canonical = with_canonical_text(
        variants.select("license", "terms", "text")
    ).withColumn("text", _remove_newlines("text"))
    digest = F.sha2("text", 256).alias("digest")
    return (
        canonical.filter(F.col("text") != "")
        .select(digest, "license", "terms")
        .distinct()
    )


def known_digests(spark: SparkSession) -> DataFrame:
    """Return the ``digest``, ``license`` and ``terms`` of every built-in notice and license text."""
    return license_digests(known_licenses(spark)).unionByName(long_text_digests(spark))


def scan_licenses(docs: DataFrame, variants: DataFrame | None = None) -> DataFrame:
    """Return one row per ``doc_id`` with the sorted ``licenses`` detected and their most restrictive ``terms``.

    ``whole_text_license`` is the license matching the full text, and ``canonical_sha256`` is that text's digest.
    If given, ``variants`` has the schema of :func:`known_licenses` and overrides :func:`known_digests`; a variant
    shared by several licenses matches all of them. Texts are scanned in full regardless of length. Unmatched
    documents, including those with null or empty text, get an empty list and null terms. Duplicate rows count once,
    rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    lookup = store(
        (
            known_digests(docs.sparkSession)
            if variants is None
            else license_digests(variants)
        ),
        "licenses",
    )
    lookup = broadcast_if_small(lookup, bytes_per_row=256)

    text = F.col("text")
    paragraphs = F.when(
        text.contains("\n\n"), F.split(F.regexp_replace(text, r"\n(?!\n)", ""), "\n")
    )
    segments = F.concat(
        F.array(_remove_newlines("text")),
        F.ifnull(paragraphs, F.array()),
        F.split(text, "\n"),
    )
    digests = (
        with_canonical_text(select_id_and_text(docs))
        .select("doc_id", F.posexplode(segments).alias("number", "unit"))
        .select(
            "doc_id",
            (F.col("number") == 0).alias("is_whole"),
            F.sha2("unit", 256).alias("digest"),
        )
    )
    is_full_text = F.col("is_whole")
    matches = digests.join(lookup, "digest", "left").filter(
        is_full_text | F.isnotnull("license")
    )
    strictness = F.array_position(F.lit(list(TERMS)), F.col("terms"))
    return matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.max(F.struct(strictness, "terms"))["terms"].alias("terms"),
        F.min(F.when(is_full_text, F.col("license"))).alias("whole_text_license"),
        F.min(F.when(is_full_text, F.col("digest"))).alias("canonical_sha256"),
    )


def _remove_newlines(column_name: str) -> Column:
    return F.replace(column_name, F.lit("\n"), F.lit(""))


def query_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, as full text or notices, and their most restrictive terms."""
    return scan_licenses(read_documents(spark, data_dir)).withColumn(
        "licenses", F.array_join("licenses", ",")
    )
