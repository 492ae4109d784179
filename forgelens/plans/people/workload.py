"""Workload distribution metrics: top authors, bus factor and co-author credit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.defaults import PREVIEW_LINES
from forgelens.functions.people import is_person, normalize_email
from forgelens.operators.ranking import top_per_group
from forgelens.plans.history.commits import commit_history, read_history
from forgelens.plans.layers.gold import count_author_total_commits
from forgelens.plans.layers.silver import select_distinct_commits
from forgelens.schemas import REPO_KEYS, SNAPSHOT_REPO_KEYS
from forgelens.sources.tables import read_commits

# Matches a full "Co-authored-by: Name <address>" trailer line, case-insensitively. Only a line feed ends a line.
_COAUTHOR_PATTERN = r"(?dim)^co-authored-by:.*<([^<>\n]*)>[ \r]*$"


def bus_factor(commits: DataFrame) -> DataFrame:
    """Compute each repository's bus factor, concentration index and Gini coefficient.

    The bus factor is the fewest authors who account for half the commits. Authors with equal commit counts
    are interchangeable, so only tiers of equal counts are sorted; n commits form at most sqrt(2n) tiers.
    """
    totals = count_author_total_commits(
        commits.filter(is_person(F.col("author_login")))
    )
    tiers = totals.groupBy(*SNAPSHOT_REPO_KEYS, "total_commits").agg(
        F.count("*").alias("people")
    )
    commits_per_author = F.col("total_commits")
    tier_size = F.col("people")
    repo_window = Window.partitionBy(SNAPSHOT_REPO_KEYS)
    higher_tiers_window = repo_window.orderBy(commits_per_author.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tiers = tiers.withColumns(
        {
            "author_count": F.sum(tier_size).over(repo_window),
            "commit_count": F.sum(tier_size * commits_per_author).over(repo_window),
            "people_above": F.coalesce(
                F.sum(tier_size).over(higher_tiers_window), F.lit(0)
            ),
            "commits_above": F.coalesce(
                F.sum(tier_size * commits_per_author).over(higher_tiers_window),
                F.lit(0),
            ),
        }
    )
    commit_share = commits_per_author / F.col("commit_count")
    authors_above = F.col("people_above")
    authors_below = F.col("author_count") - authors_above - tier_size
    needed_for_half = F.ceil(
        (F.col("commit_count") / 2 - F.col("commits_above")) / commits_per_author
    )
    # Over all author pairs, a count is added once per lower-ranked author and subtracted once per higher-ranked author.
    pairwise_differences = F.sum(
        tier_size.cast("double") * commits_per_author * (authors_below - authors_above)
    )
    return tiers.groupBy(*SNAPSHOT_REPO_KEYS, "author_count", "commit_count").agg(
        F.sum(F.least(tier_size, F.greatest(needed_for_half, F.lit(0)))).alias(
            "bus_factor"
        ),
        F.sum(tier_size * commit_share * commit_share).alias("concentration_index"),
        (pairwise_differences / F.col("author_count") / F.col("commit_count")).alias(
            "gini"
        ),
    )


def top_authors(history: DataFrame, limit: int = PREVIEW_LINES) -> DataFrame:
    """Return each organisation's top human authors with their ``main_repo``, counting mirrored commits once."""
    author_keys = ["org", "author_login"]
    commits = history.filter(is_person(F.col("author_login")))
    totals = commits.groupBy(author_keys).agg(
        F.count_distinct("sha").alias("commit_count")
    )
    commits_per_repo = commits.groupBy(*author_keys, "repo_name").count()
    repo_stats = commits_per_repo.groupBy(author_keys).agg(
        F.count("*").alias("repo_count"),
        F.min_by("repo_name", F.struct(-F.col("count"), "repo_name")).alias(
            "main_repo"
        ),
    )
    ranked = top_per_group(
        totals, ["org"], [F.desc("commit_count"), "author_login"], limit, "author_rank"
    )
    return ranked.join(repo_stats, author_keys).select(
        *author_keys, "author_rank", "commit_count", "repo_count", "main_repo"
    )


def coauthor_addresses(message: Column) -> Column:
    """Extract the normalised email addresses from a commit message's co-author trailers."""
    return F.transform(
        F.regexp_extract_all(F.ifnull(message, F.lit("")), F.lit(_COAUTHOR_PATTERN)),
        normalize_email,
    )


def coauthor_credits(raw_commits: DataFrame) -> DataFrame:
    """Count authored and co-authored commits per repository and email, splitting each commit's credit of 1 evenly."""
    history = commit_history(
        raw_commits, coauthor_addresses(F.col("commit.message")).alias("coauthors")
    )
    author_email = normalize_email(F.col("commit_author_email"))
    commit_authors = history.select(
        *REPO_KEYS,
        author_email.alias("author"),
        F.array_distinct(
            F.array_compact(F.array_append("coauthors", author_email))
        ).alias("addresses"),
    )
    is_author = F.col("email").eqNullSafe(F.col("author"))
    attributions = commit_authors.withColumn("email", F.explode("addresses"))
    return attributions.groupBy(*REPO_KEYS, "email").agg(
        F.count_if(is_author).alias("authored"),
        F.count_if(~is_author).alias("coauthored"),
        F.sum(1 / F.array_size("addresses")).alias("credit"),
    )


def query_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's bus factor and commit concentration metrics."""
    return bus_factor(
        select_distinct_commits(read_commits(spark, data_dir), "author_login")
    )


def query_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's 20 most active authors across all its repositories and snapshots."""
    return top_authors(read_history(spark, data_dir))


def query_coauthor_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commit credit split between authors and the co-authors named in commit messages."""
    return coauthor_credits(read_commits(spark, data_dir))
