"""Collaboration graph of repositories connected by shared commit authors. Bots create no connections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.people import is_person
from forgelens.operators.graphs import (
    connected_components,
    bipartite_core,
    hop_distances,
    pagerank,
)
from forgelens.operators.joins import join_skewed
from forgelens.plans.history.commits import read_history
from forgelens.schemas import REPO_KEYS
from forgelens.sources.scratch import materialize


def build_authorship_edges(history: DataFrame) -> DataFrame:
    """Build edges between repositories (``node``) and authors (``member``), with commit counts as ``weight``.

    Commits by bots or without an account are kept under a null member, so every repository appears.
    """
    login = F.col("author_login")
    counts = history.groupBy(
        *REPO_KEYS, F.when(is_person(login), login).alias("member")
    ).count()
    return materialize(
        counts.select(
            F.struct(REPO_KEYS).alias("node"), "member", F.col("count").alias("weight")
        ),
        "links",
    )


def find_repository_communities(edges: DataFrame) -> DataFrame:
    """Return each repository's connected component, labelled by its minimum node, with repository and author counts."""
    components = materialize(connected_components(edges), "components")
    sizes = components.groupBy("component").agg(F.count("*").alias("community_size"))
    by_component = join_skewed(edges, components, ["node"]).groupBy("component")
    totals = sizes.join(
        by_component.agg(F.count_distinct("member").alias("community_authors")),
        "component",
    )
    return join_skewed(components, totals, ["component"]).select(
        "node.*",
        F.col("component.org").alias("community_org"),
        F.col("component.repo_name").alias("community_repo"),
        "community_size",
        "community_authors",
    )


def compute_repository_influence(edges: DataFrame) -> DataFrame:
    """Compute the commit-weighted PageRank of each repository that has authors, normalised to a mean of 1."""
    scores = pagerank(_filter_human_edges(edges)).withColumnRenamed(
        "score", "influence"
    )
    return (
        _count_authors(edges)
        .join(scores, "node")
        .select("node.*", "author_count", "influence")
    )


def compute_collaboration_distance(edges: DataFrame) -> DataFrame:
    """Compute each repository's hop distance from the one with the most commits, or null if it is unreachable."""
    repositories = edges.groupBy("node").agg(F.sum("weight").alias("commits"))
    source_node = repositories.orderBy(F.desc("commits"), "node").limit(1)
    return repositories.join(
        hop_distances(_filter_human_edges(edges), source_node), "node", "left"
    ).select("node.*", "distance")


def find_collaboration_core(
    edges: DataFrame, min_authors: int = 3, min_repos: int = 2
) -> DataFrame:
    """Flag whether each repository with authors is in the bipartite core of the author-repository graph."""
    core = bipartite_core(
        _filter_human_edges(edges).drop("weight"),
        min_members=min_authors,
        min_nodes=min_repos,
    )
    core_sizes = core.groupBy("node").agg(F.count("*").alias("core_authors"))
    return (
        _count_authors(edges)
        .join(core_sizes, "node", "left")
        .select(
            "node.*",
            "author_count",
            F.isnotnull("core_authors").alias("in_core"),
            F.coalesce("core_authors", F.lit(0)).alias("core_authors"),
        )
    )


def query_repository_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of repositories that are connected through shared authors."""
    return find_repository_communities(
        build_authorship_edges(read_history(spark, data_dir))
    )


def query_repository_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's PageRank centrality in the author-repository graph."""
    return compute_repository_influence(
        build_authorship_edges(read_history(spark, data_dir))
    )


def query_collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's distance from the one with the most commits, in shared-author hops."""
    return compute_collaboration_distance(
        build_authorship_edges(read_history(spark, data_dir))
    )


def query_collaboration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each repository belongs to the densely connected core of the collaboration graph."""
    return find_collaboration_core(
        build_authorship_edges(read_history(spark, data_dir))
    )


def _filter_human_edges(edges: DataFrame) -> DataFrame:
    return edges.dropna(subset=["member"])


def _count_authors(edges: DataFrame) -> DataFrame:
    return (
        _filter_human_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("author_count"))
    )
