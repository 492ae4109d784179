"""Tests that the models are accurate on held-out data, avoid data leakage, and return valid output for any input."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgelens.catalog import read_module_sql
from forgelens.functions.times import parse_instant, utc_day
from forgelens.plans.history.commits import read_history
from forgelens.plans.history.snapshots import get_org_date_ranges
from forgelens.plans.models import bots, outlook, recommendations, segments, stars
from forgelens.plans.models.fitting import report_table
from forgelens.sources.tables import read_commits
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql, select
from tests.records import commit, make_input_df


def area_under_roc(labeled_scores: list[tuple]) -> float:
    positive, negative = (
        np.array([score for label, score in labeled_scores if label is target])
        for target in (True, False)
    )
    return float(np.mean(np.sign(positive[:, None] - negative[None, :])) + 1) / 2


def report(spark, warehouse: str, model_name: str) -> dict:
    return report_table(spark, warehouse, model_name).read().first().asDict()


def test_contributor_return(spark, data_dir, sample_dir, warehouse):
    predictions = collect_sorted_rows(
        outlook.query_predict_contributor_return(spark, data_dir, warehouse)
    )
    _, expected = run_sql(
        data_dir, read_module_sql(outlook, "contributor_return_outcomes")
    )
    assert_rows_equal([row[:-1] for row in predictions], expected)
    assert all(0 <= row[-1] <= 1 for row in predictions)

    auc = area_under_roc([row[-2:] for row in predictions])
    assert report(spark, warehouse, "contributor_return")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.001)
    assert auc >= 0.7 or data_dir != sample_dir


def test_commit_forecast(spark, data_dir, sample_dir, warehouse):
    predictions = collect_sorted_rows(
        outlook.query_forecast_commits(spark, data_dir, warehouse)
    )
    _, expected = run_sql(
        data_dir, read_module_sql(outlook, "commit_forecast_outcomes")
    )
    assert_rows_equal([row[:-1] for row in predictions], expected)

    prior, actual, forecast = np.array([row[2:] for row in predictions]).T
    metrics = report(spark, warehouse, "commit_forecast")
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert metrics["forecast_error"] == pytest.approx(
        np.abs(forecast - actual).sum() / actual.sum()
    )
    assert metrics["repeat_error"] == pytest.approx(
        np.abs(prior - actual).sum() / actual.sum()
    )
    assert metrics["forecast_error"] <= 0.5 or data_dir != sample_dir


@pytest.mark.parametrize(
    "days, method",
    [
        (["01-05", "02-01"], "Poisson regression"),
        (["01-05"], "Poisson regression"),
        (["02-01"], "unchanged level"),
    ],
)
def test_forecast_fits_on_single_training_row_and_reports_method(
    spark, warehouse, days, method
):
    commits_df = make_input_df(
        spark, "raw_commits", [commit(day, at=f"2026-{day}T12:00:00Z") for day in days]
    )
    ((forecast,),) = collect_sorted_rows(
        outlook.forecast_commits(commits_df).publish("forecast", warehouse),
        "forecast_commits",
    )
    assert (
        0 <= forecast < 10 and report(spark, warehouse, "forecast")["method"] == method
    )


@pytest.mark.parametrize(
    "model, outcome",
    [
        (outlook.predict_contributor_return, "returned"),
        (outlook.forecast_commits, "actual_commits"),
    ],
)
def test_held_out_commits_do_not_leak_into_predictions(
    spark, sample_dir, model, outcome
):
    commits_df = read_commits(spark, sample_dir)
    is_held_out = (
        F.datediff("last_day", utc_day(parse_instant(F.col("commit.author.date"))))
        <= outlook.HORIZON_DAYS
    )
    masked_df = commits_df.join(get_org_date_ranges(commits_df), "org").withColumn(
        "commit", F.when(~is_held_out, F.col("commit"))
    )

    baseline, masked = (
        collect_sorted_rows(model(df).predictions.drop(outcome))
        for df in (commits_df, masked_df)
    )
    assert masked == [(*row[:-1], pytest.approx(row[-1], rel=1e-6)) for row in baseline]


def test_expected_stars_match_least_squares_fit(spark, data_dir, warehouse):
    _, observed = run_sql(data_dir, read_module_sql(stars, "star_observations"))
    target, *features = np.log1p([row[3:] for row in observed]).T
    design_matrix = np.column_stack([np.ones_like(target), *features])
    coefficients = np.linalg.lstsq(design_matrix, target)[0]

    expected = [
        (*row, fitted, (1 + row[3]) / np.exp(fitted))
        for row, fitted in zip(observed, design_matrix @ coefficients)
    ]
    assert_rows_equal(
        collect_sorted_rows(stars.query_expected_stars(spark, data_dir, warehouse)),
        expected,
    )
    assert list(report(spark, warehouse, "stars").values())[3:] == pytest.approx(
        coefficients
    )


def test_expected_stars_with_collinear_features(spark):
    key_schema = "org string, extract_date date, repo_name string"
    day = date(2026, 1, 1)
    repositories = [
        ("o", day, "a", 1, 0),
        ("o", day, "b", 2, 8),
        ("o", day, "c", 3, 99),
    ]
    commits = [
        ("o", day, "a", "ann"),
        ("o", day, "b", "ann"),
        ("o", day, "c", "ann"),
        ("o", day, "c", "bo"),
    ]
    fit_result = stars.fit_expected_stars(
        spark.createDataFrame(
            repositories, f"{key_schema}, repo_id long, stargazers_count long"
        ),
        spark.createDataFrame(commits, f"{key_schema}, author_login string"),
    )
    assert_rows_equal(
        collect_sorted_rows(fit_result.predictions, "repo_id", "star_ratio"),
        [(1, 1 / 3), (2, 3.0), (3, 1.0)],
    )


def test_segments(spark, data_dir, sample_dir, warehouse):
    predictions = collect_sorted_rows(
        segments.query_segment_contributors(spark, data_dir, warehouse)
    )
    _, expected = run_sql(data_dir, read_module_sql(segments, "author_measures"))
    assert_rows_equal([row[:-1] for row in predictions], expected)
    assert len({row[1:] for row in predictions}) == len(
        {row[1:-1] for row in predictions}
    )

    features = np.array([row[1:-1] for row in predictions])
    labels = np.array([row[-1] for row in predictions])
    segment_masks = [labels == segment for segment in range(4)]
    mean_commits = [features[mask, 0].mean() for mask in segment_masks]
    assert mean_commits == sorted(mean_commits)
    segment_sizes = collect_sorted_rows(
        report_table(spark, warehouse, "contributor_segments").read(),
        "segment",
        "authors",
    )
    assert segment_sizes == [
        (segment, mask.sum()) for segment, mask in enumerate(segment_masks)
    ]

    scaled_features = np.log1p(features) / np.log1p(features).std(axis=0)
    unexplained_variance = (
        sum(
            scaled_features[mask].var(axis=0).sum() * mask.sum()
            for mask in segment_masks
        )
        / scaled_features.size
    )
    assert unexplained_variance <= 0.35 or data_dir != sample_dir


def test_contributors_with_identical_features_form_one_segment(spark):
    schema = (
        "org string, repo_name string, author_login string, commit_timestamp timestamp"
    )
    history_df = spark.createDataFrame(
        [("o", "r", login, None) for login in ("ann", "bo", "cy")], schema
    )
    assert (
        collect_sorted_rows(
            segments.segment_contributors(history_df).predictions, "segment"
        )
        == [(0,)] * 3
    )


def test_bot_commits(spark, data_dir, sample_dir):
    predictions = collect_sorted_rows(bots.query_detect_bot_commits(spark, data_dir))
    _, expected = run_sql(data_dir, read_module_sql(bots, "commits_to_score"))
    assert_rows_equal([row[:-1] for row in predictions], expected)
    assert all(0 <= row[-1] <= 1 for row in predictions)
    assert (
        area_under_roc([row[-2:] for row in predictions]) >= 0.9
        or data_dir != sample_dir
    )


def test_held_out_labels_and_logins_do_not_leak_into_bot_model(spark, small_dir):
    history_df = read_history(spark, small_dir)
    relabelled_login = F.when(
        F.col("sha") < "4", F.concat("author_login", F.lit("[bot]"))
    ).otherwise(F.col("author_login"))
    relabelled_df = history_df.select(
        "org",
        "repo_name",
        "sha",
        "message",
        "commit_timestamp",
        relabelled_login.alias("author_login"),
    )

    before, after = (
        collect_sorted_rows(bots.detect_bot_commits(df).predictions.drop("is_bot"))
        for df in (history_df, relabelled_df)
    )
    assert after == [(*row[:-1], pytest.approx(row[-1], abs=1e-6)) for row in before]


def test_recommendations(spark, data_dir, warehouse):
    query = "SELECT author_login, org, repo_name FROM people_history GROUP BY ALL ORDER BY min(sha), org, repo_name"
    repos_by_author = defaultdict(list)
    for login, *repo in select(data_dir, query):
        repos_by_author[login].append(tuple(repo))
    all_repos = set(select(data_dir, "SELECT DISTINCT org, repo_name FROM history"))
    predictions = collect_sorted_rows(
        recommendations.query_recommend_repositories(spark, data_dir, warehouse)
    )

    eval_authors = {
        login: repos for login, repos in repos_by_author.items() if len(repos) > 1
    }
    assert {row[0] for row in predictions} == set(eval_authors)
    for login, (held_out_repo, *train_repos) in eval_authors.items():
        candidate_repos = all_repos - set(train_repos)
        recommended = {
            (org, repo): (rank, is_hit)
            for author, rank, org, repo, is_hit in predictions
            if author == login
        }
        assert set(recommended) <= candidate_repos and len(recommended) == min(
            5, len(candidate_repos)
        )
        assert list(recommended.values()) == [
            (rank, repo == held_out_repo) for rank, repo in enumerate(recommended, 1)
        ]

    hit_rate = sum(row[-1] for row in predictions) / len(eval_authors)
    assert report(spark, warehouse, "recommendations")["hit_share"] == pytest.approx(
        hit_rate
    )
    assert hit_rate >= 0.3
