"""Incrementally scan every version of every file for secrets, using a ledger to avoid rescanning.

Each text is a *blob*, content-addressed by its SHA-256. The ledger records which rule versions each blob was scanned
with and their findings, so a run scans only new (blob, rule version) pairs. It stores offsets, never the secrets.
Everything runs as Spark SQL expressions.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.llm.corpus import read_documents, store, text_or_empty
from forgelens.operators.joins import join_skewed
from forgelens.sources import filesystem
from forgelens.sources.scratch import scratch_path

LEDGER_SCHEMA = "blob binary, rule_versions array<string>, findings array<struct<rule_version string, start long, end long>>"


class Rule(NamedTuple):
    """A detection rule for one ``kind`` of secret. ``pattern`` is a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose ``secret_group`` has fewer than ``min_length`` characters
    are filtered out after matching. A finding spans the whole match.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Return a hash of all the rule's fields, so that editing a rule always triggers a rescan."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger at ``path``, or return an empty DataFrame if it does not exist yet."""
    if filesystem.exists(spark, path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{LEDGER_SCHEMA}>").alias("entry"))
        .select("entry.*")
        .limit(0)
    )


def scan_versions(
    versions: DataFrame,
    key_cols: Sequence[str],
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each row's ``key_cols``, such as a path and a commit, with the ``findings`` in its ``text``.

    A finding has a ``kind``, a ``start`` and an exclusive ``end``, as 0-based code point offsets. Findings are sorted
    by start, then by rule order. Texts are scanned in full regardless of length, and null text is treated as empty.
    Keys may be null, duplicate rows are preserved, other columns are ignored, and empty input returns no rows.

    New scan results are appended to the ledger. Entries are self-contained and duplicates are tolerated, so
    interrupted or concurrent runs are safe.
    """
    spark = versions.sparkSession
    texts = versions.select(
        F.struct(*key_cols).alias("path"), text_or_empty().alias("text")
    )
    texts = texts.withColumn("blob", F.unhex(F.sha2("text", 256)))
    paths = store(texts.drop("text"), "blob-paths")

    unscanned = store(
        _find_unscanned_blobs(paths, read_ledger(spark, ledger_path), rules),
        "unseen-blobs",
    )
    _scan(join_skewed(texts, unscanned, ["path", "blob"]), rules).write.mode(
        "append"
    ).parquet(ledger_path)

    findings = _current_findings(read_ledger(spark, ledger_path), rules)
    return join_skewed(paths, findings, ["blob"], "left").select(
        "path.*", F.ifnull("findings", F.array()).alias("findings")
    )


def _find_unscanned_blobs(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each blob that needs scanning, with its missing ``rule_versions`` and one ``path`` to read it from."""
    blobs = paths.groupBy("blob").agg(F.min("path").alias("path"))
    scanned = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    missing_versions = F.array_except(
        F.lit([rule.version for rule in rules]), F.ifnull("seen", F.array())
    )
    unscanned = blobs.join(scanned, "blob", "left").select(
        "blob", "path", missing_versions.alias("rule_versions")
    )
    return unscanned.filter(F.size("rule_versions") > 0)


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan the text of each blob and return ledger entries.

    Spark SQL returns the text of all matches but not their offsets. Splitting on the pattern gives the gaps between
    matches, and a running sum of gap and match lengths gives each match's end offset.
    """

    def extract_matches(rule: Rule, group: int) -> Column:
        return F.regexp_extract_all("text", F.lit(rule.pattern), group)

    def build_match_metadata(rule: Rule, matches: Column) -> Column:
        secrets = (
            extract_matches(rule, rule.secret_group) if rule.secret_group else matches
        )
        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
        metadata = F.transform(
            F.arrays_zip(
                gaps.alias("gap"), matches.alias("match"), secrets.alias("secret")
            ),
            lambda part, index: F.struct(
                F.lit(rule.version).alias("rule_version"),
                index.alias("number"),
                F.length(part["gap"]).alias("gap"),
                F.length(part["match"]).alias("length"),
                (F.length(part["secret"]) >= rule.min_length).alias("counts"),
            ),
        )
        return F.when(F.size(matches) > 0, metadata).otherwise(F.array())

    rules_by_column = {f"matches_{index}": rule for index, rule in enumerate(rules)}
    matched = blobs.withColumns(
        {
            column: F.when(
                F.array_contains("rule_versions", rule.version),
                extract_matches(rule, 0),
            )
            for column, rule in rules_by_column.items()
        }
    )
    all_matches = F.concat(
        *(
            build_match_metadata(rule, F.col(column))
            for column, rule in rules_by_column.items()
        )
    )
    lengths = matched.select(
        "blob", "rule_versions", F.inline_outer(all_matches)
    ).distinct()
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("blob", "rule_version").orderBy("number")
    )
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    with_offsets = lengths.repartition("blob").withColumn("end", end)
    return with_offsets.groupBy("blob", "rule_versions").agg(
        F.collect_list(F.when(F.col("counts"), finding)).alias("findings")
    )


def _current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each blob's sorted ``findings`` for the given rule versions, omitting blobs that have none."""
    rule_number = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    ).cast("int")
    current = (
        ledger.select("blob", F.inline("findings"))
        .withColumn("rule", rule_number)
        .filter(F.col("rule") > 0)
    )
    kinds = F.lit([rule.kind for rule in rules])
    findings = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rule", "end"))),
        lambda x: F.struct(
            F.element_at(kinds, x["rule"]).alias("kind"),
            x["start"].alias("start"),
            x["end"].alias("end"),
        ),
    )
    return current.groupBy("blob").agg(findings.alias("findings"))


def query_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts and a digest for the three base kinds, and spans for all kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_versions(
        read_documents(spark, data_dir),
        ["doc_id"],
        scratch_path(spark, "secret-ledger"),
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )
