"""Compare the repository graph reports with brute-force implementations on the same tables."""

from collections import Counter

import pytest

from forgelens.plans.network import collaboration
from tests import brute_force
from tests.compare import collect_sorted_rows, select


@pytest.fixture
def weights(data_dir) -> dict[tuple, int]:
    return {
        ((org, repo), login): commits
        for org, repo, login, commits in select(data_dir, "FROM authorship")
    }


@pytest.fixture
def repositories(data_dir) -> list[tuple]:
    """Return all repositories, sorted by descending commit count."""
    return select(
        data_dir,
        "SELECT org, repo_name FROM history GROUP BY ALL ORDER BY count(*) DESC, org, repo_name",
    )


def test_communities_match_connected_components(spark, data_dir, weights, repositories):
    community_by_repo = brute_force.components(
        {*weights, *((repo, None) for repo in repositories)}
    )
    repo_counts = Counter(community_by_repo.values())
    author_counts = Counter(
        community
        for community, _ in {
            (community_by_repo[repo], login) for repo, login in weights
        }
    )

    expected = sorted(
        (*repo, *community, repo_counts[community], author_counts[community])
        for repo, community in community_by_repo.items()
    )
    assert (
        collect_sorted_rows(collaboration.query_repository_communities(spark, data_dir))
        == expected
    )


def test_distances_match_shortest_path_lengths(spark, data_dir, weights, repositories):
    distances = brute_force.shortest_path_lengths(set(weights), repositories[0])
    expected = [(*repo, distances.get(repo)) for repo in sorted(repositories)]
    assert (
        collect_sorted_rows(collaboration.query_collaboration_distance(spark, data_dir))
        == expected
    )


def test_collaboration_core_matches_brute_force(spark, data_dir, weights):
    author_counts = Counter(repo for repo, _ in weights)
    core_author_counts = Counter(
        repo for repo, _ in brute_force.core(set(weights), min_members=3, min_nodes=2)
    )

    expected = sorted(
        (*repo, count, repo in core_author_counts, core_author_counts[repo])
        for repo, count in author_counts.items()
    )
    assert (
        collect_sorted_rows(collaboration.query_collaboration_core(spark, data_dir))
        == expected
    )


def test_influence_approximates_exact_pagerank(spark, data_dir, weights):
    author_counts = Counter(repo for repo, _ in weights)
    scores = brute_force.exact_pagerank(weights)
    expected = [
        (*repo, author_counts[repo], pytest.approx(scores[repo], rel=0.005))
        for repo in sorted(scores)
    ]
    assert (
        collect_sorted_rows(collaboration.query_repository_influence(spark, data_dir))
        == expected
    )
