"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from forgelens.catalog import all_queries
from forgelens.operators.joins import join_skewed
from forgelens.operators.ranking import number_rows
from forgelens.plans.extraction.pages import snapshot_pages
from forgelens.plans.extraction.runs import create_single_run
from forgelens.plans.layers.silver import project_contributors
from forgelens.plans.people.anonymous import (
    match_anonymous_contributors,
    count_distinct_people,
)
from forgelens.sources.tables import read_records
from tests.records import (
    EXTRACT_DATE,
    ORG,
    commit,
    contributor,
    make_input_df,
    make_sha,
)

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffled_rows(capsys, configure):
    """Return a function that executes a DataFrame with auto-broadcast disabled and counts the shuffled rows."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def count_shuffled_rows(df) -> float:
        df.collect()
        df.explain("formatted")
        return sum(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
                ),
            )
        )

    return count_shuffled_rows


@pytest.mark.parametrize(
    "name, unread",
    [
        ("repo_activity", ["commit", "author"]),
        ("weekly_trends", ["message", "email", "login"]),
        ("contributor_timeline", ["message", "email"]),
        ("final_checks", ["message", "email"]),
        ("rolling_activity", ["message", "email"]),
        ("language_distribution", ["stargazers_count", "created_at"]),
        ("select_snapshot", ["body"]),
    ],
)
def test_reports_prune_unused_columns(spark, small_dir, plan_of, name, unread):
    schemas = " ".join(
        re.findall(r"ReadSchema: (\S+)", plan_of(QUERIES[name](spark, small_dir)))
    )
    assert schemas and not any(f"{field}:" in schemas for field in unread)


@pytest.mark.parametrize(
    "name",
    ["silver_commits", "report_previews", "repository_scorecard", "coauthor_credits"],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["scan_commits", "page_manifest", "extraction_restart_plan"]
)
def test_page_json_is_parsed_once(spark, small_dir, plan_of, name):
    assert plan_of(QUERIES[name](spark, small_dir)).count("from_json(") == 1


def test_window_group_limit_is_applied_before_each_shuffle(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["silver_repositories"](spark, small_dir))
    assert re.findall(r"row_number\(\), (\d+), Partial", plan) == ["200", "1"]


def test_single_run_pushes_down_snapshot_filters_with_one_scan_and_one_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(
        snapshot_pages(
            create_single_run(spark, ORG, EXTRACT_DATE),
            read_records(spark, odd_dir, ["commits"]),
        )
    )
    (scan,) = (line for line in plan.splitlines() if "raw_commits" in line)
    pushed_filters = scan.partition("PushedFilters")[2]
    assert all(
        f"{comparison}ThanOrEqual({operands})" in pushed_filters
        for comparison in ("Less", "Greater")
        for operands in (f"org,{ORG}", f"extract_date,{EXTRACT_DATE}")
    )
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        r"keys=\[[^\]]*record", plan
    )


def test_skewed_join_key_is_split_even_between_aggregations(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 5 > 0, 0).otherwise(F.col("id") % 1_000)
    facts_df = spark.range(100_000, numPartitions=4).withColumn("key", skewed_key)
    lookup_df = spark.range(1_000).groupBy(F.col("id").alias("key")).count()

    def uses_skew_join(joined_df) -> bool:
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        totals_df.collect()
        return "skew=true" in plan_of(totals_df)

    assert uses_skew_join(join_skewed(facts_df, lookup_df, ["key"]))
    assert not uses_skew_join(facts_df.join(lookup_df, "key"))


def test_row_numbering_distributes_large_tied_group_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(80_000).withColumns({"key": F.lit("hot"), "score": F.lit(1)})
    part_files = number_rows(df, ["key"], ["score", "id"], "place").inputFiles()
    assert max(spark.read.parquet(path).count() for path in part_files) < 20_000


def test_anonymous_matching_does_not_shuffle_dissimilar_names_per_character(
    spark, shuffled_rows
):
    names = ["Kim Jones", *(f"{make_sha(i)} {make_sha(-i)}" for i in range(1, 300))]
    commits = [
        commit(str(i), f"user{i}", account=i, name=name) for i, name in enumerate(names)
    ]
    matches_df = match_anonymous_contributors(
        make_input_df(spark, "raw_contributors", [contributor(1, name="Kim Joness")]),
        make_input_df(spark, "raw_commits", commits),
    )
    assert len(names) < shuffled_rows(matches_df) < 25 * len(names)
    assert [match.contributor_id for match in matches_df.collect()] == [0]


def test_count_distinct_people_shuffles_contributors_with_login_once(
    spark, shuffled_rows
):
    accounts = [contributor(i, f"user{i}", id=i) for i in range(1, 501)]
    contributors_df = project_contributors(
        make_input_df(
            spark, "raw_contributors", [*accounts, contributor(0, name="Kim Jones")]
        )
    )
    matches_df = spark.createDataFrame(
        [(ORG, "core", "Kim Jones", 1)],
        "org string, repo_name string, anonymous_name string, contributor_id long",
    )
    counts_df = count_distinct_people(contributors_df, matches_df)
    assert len(accounts) <= shuffled_rows(counts_df) < 1.1 * len(accounts)
    assert [(row.matched_entries, row.people_count) for row in counts_df.collect()] == [
        (1, len(accounts))
    ]
