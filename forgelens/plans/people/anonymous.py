"""Match anonymous contributor records to accounts to avoid double counting.

An anonymous record has only a name, which is compared with the commit author names of accounts in the
same organisation. Names are joined on lookup keys, and accounts are pre-aggregated to one row per key,
so a name that thousands share costs no more than a rare one. Typos are resolved beforehand among an
organisation's distinct spellings, so each name has few keys regardless of its length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.names import name_key, tokenize_name
from forgelens.functions.people import is_person
from forgelens.operators.joins import join_skewed, union_by_name
from forgelens.operators.typos import typo_pairs
from forgelens.plans.layers.silver import dedup_contributors
from forgelens.schemas import REPO_KEYS, SNAPSHOT_REPO_KEYS
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import read_commits, read_contributors

# Types of match evidence, strongest first.
EVIDENCE_TYPES = [
    "name_in_repo",
    "name_in_org",
    "similar_name_in_repo",
    "similar_name_in_org",
    "initial_in_repo",
    "given_name_in_repo",
]

# Minimum ``name_similarity`` for a fuzzy match: one substitution in five characters, or one transposition in ten.
MIN_SIMILARITY = 0.8

# Generic names from automation or default configurations that do not identify a person.
PLACEHOLDER_NAMES = [
    "",
    "admin",
    "anonymous",
    "builder",
    "dev",
    "developer",
    "root",
    "test",
    "unknown",
    "user",
]


def match_anonymous_contributors(
    raw_contributors: DataFrame,
    raw_commits: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per repository and anonymous name, with its best-matching account.

    Only the strongest ``evidence`` type found is used. The ``status`` is ``matched`` if it yields
    one account, ``ambiguous`` if it yields several, and ``unmatched`` if there is no evidence.
    """
    anonymous = (
        raw_contributors.filter("login IS NULL AND name IS NOT NULL")
        .select(*REPO_KEYS, "name")
        .distinct()
    )
    anonymous = _tokenize_names(anonymous, "anonymous")
    account_names = materialize(
        _get_account_aliases(raw_contributors, raw_commits), "accounts"
    )
    accounts = account_names.groupBy("contributor_id").agg(
        F.max_by("login", F.struct("last_seen", "login")).alias("login"),
        F.max_by("name", F.struct("signatures", "name")).alias("usual_name"),
    )
    # An account's aliases in a repository are its login, its author names there and its most used name in any repository.
    aliases = (
        join_skewed(account_names, accounts.drop("login"), ["contributor_id"])
        .select(
            *REPO_KEYS,
            "contributor_id",
            F.explode(F.array("login", "name", "usual_name")).alias("name"),
        )
        .dropna()
        .distinct()
    )
    aliases = _tokenize_names(aliases, "aliases")
    is_unique = F.col("least_id") == F.col("greatest_id")
    matches = anonymous.join(
        _find_strongest_evidence(anonymous, aliases, min_similarity),
        [*REPO_KEYS, "name"],
        "left",
    ).select(
        *REPO_KEYS,
        F.col("name").alias("anonymous_name"),
        F.when(is_unique, "matched")
        .when(~is_unique, "ambiguous")
        .otherwise("unmatched")
        .alias("status"),
        F.get(F.lit(EVIDENCE_TYPES), "strength").alias("evidence"),
        F.when(is_unique, F.col("least_id")).alias("contributor_id"),
    )
    return join_skewed(matches, accounts.drop("usual_name"), ["contributor_id"], "left")


def count_distinct_people(contributors: DataFrame, matches: DataFrame) -> DataFrame:
    """Count the cleaned ``contributors`` records and distinct people per snapshot and repository.

    Records of the same account count as one person regardless of login, together with the anonymous
    records that ``matches`` links to that account. Every other record counts as a separate person.
    """
    matched_ids = matches.select(
        *REPO_KEYS, "anonymous_name", F.col("contributor_id").alias("matched_id")
    )
    # Only anonymous records can match, so the rest skip the join and its shuffle.
    is_anonymous = F.col("is_anonymous").eqNullSafe(True)
    anonymous = contributors.filter(is_anonymous).withColumn(
        "anonymous_name", F.col("contributor_name")
    )
    anonymous_with_matches = join_skewed(
        anonymous, matched_ids, [*REPO_KEYS, "anonymous_name"], "left"
    )
    records = union_by_name(
        [anonymous_with_matches, contributors.filter(~is_anonymous)]
    )
    account_id = F.coalesce("contributor_id", "matched_id")
    return records.groupBy(SNAPSHOT_REPO_KEYS).agg(
        F.count("*").alias("contributor_count_snapshot"),
        F.count("matched_id").alias("matched_entries"),
        (F.count_distinct(account_id) + F.count_if(account_id.isNull())).alias(
            "people_count"
        ),
    )


def query_match_anonymous_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anonymous contributor with their matching account, if any."""
    return match_anonymous_contributors(
        read_contributors(spark, data_dir), read_commits(spark, data_dir)
    )


def query_people_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's contributor count after deduplicating renamed accounts and anonymous matches."""
    contributors = dedup_contributors(read_contributors(spark, data_dir))
    return count_distinct_people(
        contributors, query_match_anonymous_contributors(spark, data_dir)
    )


def _get_account_aliases(
    raw_contributors: DataFrame, raw_commits: DataFrame
) -> DataFrame:
    """Return one row per repository, human account, login and name seen in commits or contributor lists."""
    commit_authors = raw_commits.select(
        *REPO_KEYS, "extract_date", "author.id", "author.login", "commit.author.name"
    )
    listed_accounts = raw_contributors.select(*REPO_KEYS, "extract_date", "id", "login")
    return (
        commit_authors.unionByName(listed_accounts, allowMissingColumns=True)
        .filter(F.isnotnull("id") & is_person(F.col("login")))
        .groupBy(*REPO_KEYS, F.col("id").alias("contributor_id"), "login", "name")
        .agg(
            F.max("extract_date").alias("last_seen"),
            F.count("name").alias("signatures"),
        )
    )


def _find_strongest_evidence(
    anonymous: DataFrame, aliases: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``strength`` and its minimum and maximum account IDs for each anonymous name with evidence."""
    anon_variants = _generate_name_variants(anonymous, shorten=False)
    alias_variants = _generate_name_variants(aliases, shorten=True)
    is_fuzzy = F.col("evidence").startswith("similar_")
    typos = typo_pairs(
        anon_variants.filter(is_fuzzy),
        alias_variants.filter(is_fuzzy),
        ["org"],
        min_similarity,
    )
    corrected = join_skewed(
        anon_variants.filter(is_fuzzy), typos, ["org", "spelling"]
    ).drop("spelling")
    lookups = anon_variants.filter(~is_fuzzy).unionByName(
        corrected.withColumnRenamed("correction", "spelling")
    )
    # An account's exact name is already among its fuzzy-match variants, so the exact-match rows are redundant.
    candidates = (
        alias_variants.filter(~F.col("evidence").startswith("name_"))
        .groupBy("scope", "spelling")
        .agg(
            F.min("contributor_id").alias("least_id"),
            F.max("contributor_id").alias("greatest_id"),
        )
    )
    # A name is looked up once per repository, so there are no hot keys and the join can reuse the candidates' partitioning.
    return (
        lookups.join(candidates, ["scope", "spelling"])
        .groupBy("name", *REPO_KEYS)
        .agg(
            F.min("strength").alias("strength"),
            F.min_by("least_id", F.struct("strength", "least_id")).alias("least_id"),
            F.max_by("greatest_id", F.struct(-F.col("strength"), "greatest_id")).alias(
                "greatest_id"
            ),
        )
    )


def _tokenize_names(df: DataFrame, label: str) -> DataFrame:
    """Tokenize each name into ``words`` and materialize the result for reuse by downstream steps."""
    return materialize(df.withColumn("words", tokenize_name(F.col("name"))), label)


def _generate_name_variants(df: DataFrame, shorten: bool) -> DataFrame:
    """Return one row per name, ``evidence`` type and ``spelling``; ``strength`` indexes :data:`EVIDENCE_TYPES`.

    Equal spellings match only within a ``scope``, a hash of the name form and its repository or organisation.
    With ``shorten``, full names also produce abbreviated variants; otherwise only already abbreviated names do.
    """
    full_name = F.col("full_name")
    is_full_name = F.array_size("words") > 1
    given_name = F.get("words", 0)
    family_name = F.try_element_at("words", F.lit(-1))
    order_variants = F.array_distinct(F.array(full_name, F.array_join("words", " ")))
    with_initial = F.concat_ws(" ", F.left(given_name, F.lit(1)), family_name)
    spellings = {
        "name_in_repo": F.array(full_name),
        "name_in_org": F.when(is_full_name, F.array(full_name)),
        "similar_name_in_repo": order_variants,
        "similar_name_in_org": F.when(is_full_name, order_variants),
        "initial_in_repo": F.when(
            is_full_name & ((F.length(given_name) == 1) | shorten),
            F.array(with_initial),
        ),
        "given_name_in_repo": F.when(~is_full_name | shorten, F.array(given_name)),
    }
    evidence = F.col("evidence")
    repo_scope = F.when(evidence.endswith("_repo"), F.col("repo_name"))
    name_form = F.replace(evidence, F.lit("similar_"))
    return (
        df.withColumn("full_name", name_key(F.col("words")))
        .select(
            "*",
            F.posexplode(F.array(*(spellings[kind] for kind in EVIDENCE_TYPES))).alias(
                "strength", "spellings"
            ),
        )
        .withColumn("evidence", F.get(F.lit(EVIDENCE_TYPES), "strength"))
        .withColumn("spelling", F.explode("spellings"))
        .filter(~F.col("spelling").isin(PLACEHOLDER_NAMES))
        .withColumn("scope", F.xxhash64("org", repo_scope, name_form))
        .drop("words", "full_name", "spellings")
    )
