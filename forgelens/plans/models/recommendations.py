"""Recommend repositories to potential contributors.

The model ranks repositories by popularity among the authors in each *context*. In descending order of
weight, an author's contexts are their home (most committed to) repository, each of their organisations,
and the global context. A repository's score is its highest weighted share across the author's contexts.
The exact top five can therefore be found among the top candidates of those few rankings, without
a cross join of authors and repositories or a self-join of each author's repositories.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.people import is_person
from forgelens.operators.joins import join_skewed, union_by_name
from forgelens.operators.ranking import number_rows, top_per_group
from forgelens.plans.history.commits import read_history
from forgelens.plans.models.fitting import FitResult
from forgelens.schemas import REPO_KEYS
from forgelens.sources.scratch import materialize

_HOME_WEIGHT = 1.0
_ORG_WEIGHT = 0.5
_EVERYBODY_WEIGHT = 0.001


def recommend(
    interactions: DataFrame, repositories: DataFrame, authors: DataFrame, top_k: int
) -> DataFrame:
    """For each ``author_login`` in ``authors``, return the ``top_k`` repositories they have not contributed to.

    ``interactions`` holds ``commits`` per ``author_login`` and ``repo``, a struct of organisation and name.
    """
    home_repo = F.min_by("repo", F.struct(-F.col("commits"), "repo")).alias("home")
    interactions = materialize(
        join_skewed(
            interactions,
            interactions.groupBy("author_login").agg(home_repo),
            ["author_login"],
        ),
        "work",
    )
    rankings = _rank_repos_by_context(interactions, repositories)

    contexts = {
        _HOME_WEIGHT: F.col("home"),
        _ORG_WEIGHT: _context_key(F.col("repo.org")),
        _EVERYBODY_WEIGHT: _context_key(),
    }
    weighted_contexts = [
        F.struct(F.lit(weight).alias("weight"), key.alias("context"))
        for weight, key in contexts.items()
    ]
    seen_repos = join_skewed(
        interactions, authors, ["author_login"], "left_semi"
    ).select("*", F.inline(F.array(*weighted_contexts)))
    # The best unseen repositories are either at the top of a ranking or just after one the author already contributes to.
    candidate_ranks = (
        join_skewed(seen_repos, rankings, ["context", "repo"], "left")
        .withColumn("behind", F.explode(F.array_compact(F.array(F.lit(0), "place"))))
        .withColumn(
            "place", F.explode(F.sequence(F.col("behind") + 1, F.col("behind") + top_k))
        )
        .select("author_login", "context", "weight", "place")
        .distinct()
    )
    scores = (
        join_skewed(candidate_ranks, rankings, ["context", "place"])
        .groupBy("author_login", "repo")
        .agg(F.max(F.col("weight") * F.col("share")).alias("score"))
        .join(interactions, ["author_login", "repo"], "left_anti")
    )
    return top_per_group(
        scores,
        ["author_login"],
        [F.desc("score"), "repo"],
        top_k,
        "recommendation_rank",
    )


def recommend_repositories(history: DataFrame, top_k: int = 5) -> FitResult:
    """Hold out one repository per multi-repository author, recommend from the rest, and flag the hits."""
    login = F.col("author_login")
    interactions = history.groupBy(
        F.when(is_person(login), login).alias("author_login"),
        F.struct(REPO_KEYS).alias("repo"),
    ).agg(F.count("*").alias("commits"), F.min("sha").alias("least_sha"))
    interactions = materialize(interactions, "work")
    human_interactions = interactions.filter(login.isNotNull())
    holdout_df = human_interactions.groupBy(login).agg(
        F.min_by("repo", F.struct("least_sha", "repo")).alias("repo"),
        (F.count("*") > 1).alias("is_hidden"),
    )
    holdout_df = materialize(holdout_df.filter("is_hidden"), "hidden")
    train_df = human_interactions.join(
        holdout_df, ["author_login", "repo"], "left_anti"
    )

    recommendations = recommend(
        train_df, interactions.select("repo").distinct(), holdout_df, top_k
    )
    predictions = recommendations.join(
        holdout_df, ["author_login", "repo"], "left"
    ).select(
        login, "recommendation_rank", "repo.*", F.isnotnull("is_hidden").alias("is_hit")
    )
    predictions = materialize(predictions, "recommendations")
    num_authors = F.count_if(F.col("recommendation_rank") == 1)
    report = predictions.agg(
        num_authors.alias("authors"),
        F.try_divide(F.count_if("is_hit"), num_authors).alias("hit_share"),
    )
    return FitResult(predictions, report, "popularity by context")


def query_recommend_repositories(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Recommend five repositories per author, evaluated against a leave-one-out holdout."""
    return recommend_repositories(read_history(spark, data_dir)).publish(
        "recommendations", warehouse
    )


def _context_key(org: Column | None = None) -> Column:
    """Build a context key as a repository struct: null name for an organisation, both fields null for the global context."""
    return (
        F.struct(F.lit(org), F.lit(None))
        .cast("struct<org string, repo_name string>")
        .alias("context")
    )


def _rank_repos_by_context(
    interactions: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Return each context's repositories with their rank (``place``) and ``share`` of its interactions."""
    non_home = interactions.filter(F.col("repo") != F.col("home"))
    occurrences = union_by_name(
        [
            non_home.select(F.col("home").alias("context"), "repo"),
            non_home.select(
                F.col("repo").alias("context"), F.col("home").alias("repo")
            ),
            # Apply add-one smoothing so that repositories without contributors can still be recommended.
            *(
                df.select(_context_key(F.col("repo.org")), "repo")
                for df in (interactions, repositories)
            ),
            *(df.select(_context_key(), "repo") for df in (interactions, repositories)),
        ]
    )
    counts = occurrences.groupBy("context", "repo").count()
    rankings = number_rows(
        counts,
        ["context"],
        [F.desc("count"), "repo"],
        "place",
        totals={"votes": "count"},
    )
    return rankings.select(
        "context", "place", "repo", (F.col("count") / F.col("votes")).alias("share")
    )
