"""Replay extraction runs against a table of recorded API responses, such as a caching proxy's log.

Replay follows the live client's rules: transient errors are retried, other errors fail the run, and the token is
never sent to another host. Pagination links are resolved with joins, so n pages take about log n iterations.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.defaults import REPO_LIMIT
from forgelens.functions.page_json import parse_page_items
from forgelens.functions.times import format_timestamp
from forgelens.operators.chains import walk_chains
from forgelens.operators.joins import join_skewed, union_by_name
from forgelens.operators.ranking import first_per_key, top_per_group
from forgelens.plans.extraction.fetching import first_page_url
from forgelens.plans.extraction.runs import window_start
from forgelens.schemas import COMMITS, CONTRIBUTORS, REPOS, SNAPSHOT_KEYS
from forgelens.sources.rest_api import ApiClient
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import read_recorded_api

_LIST_KEYS = ["run_id", "source", "repo_name"]
_URL_ORIGIN_PATTERN = r"^[a-z]+://[^/]*"
_NEXT_LINK_PATTERN = r'<([^>]*)>\s*;\s*rel="next"'


def replay_runs(
    runs: DataFrame, responses: DataFrame, max_attempts: int = ApiClient.attempts
) -> DataFrame:
    """Return every page the runs request, with its ``response_id`` and its ``item_count`` or ``error``.

    Pagination stops at the last page or first error; repository lists also stop once ``repo_limit`` active repositories
    are found. Any error sets ``run_failed`` for the whole run, and none of its pages should be landed. ``url`` is relative
    to the recorded host.
    """
    final_responses = materialize(
        _select_final_responses(responses, max_attempts), "answers"
    )
    links = (
        final_responses.filter("error IS NULL")
        .select("run_id", "url", "next_url")
        .dropna()
    )
    pages = walk_chains(
        _build_initial_requests(runs), links, ["run_id"], "url", "next_url"
    ).withColumnRenamed("step", "page")
    pages = join_skewed(pages, final_responses, ["run_id", "url"], "left")

    page_window = Window.partitionBy(_LIST_KEYS).orderBy("page")
    prior_active_count = F.sum("active_count").over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_past_limit = (F.col("source") == REPOS) & F.ifnull(
        prior_active_count >= F.col("repo_limit"), F.lit(False)
    )
    error = (
        F.when(F.col("is_revisit"), "link_loop")
        .when(F.isnull("status"), "no_answer")
        .otherwise(F.col("error"))
    )
    pages = pages.withColumns({"is_unneeded": is_past_limit, "error": error})
    pages = materialize(pages.filter("NOT is_unneeded"), "pages")

    run_statuses = pages.groupBy("run_id").agg(
        (F.count("error") > 0).alias("run_failed")
    )
    return join_skewed(pages, run_statuses, ["run_id"]).select(
        *(
            "run_id",
            *SNAPSHOT_KEYS,
            "source",
            "repo_name",
            "page",
            "url",
            "response_id",
            "status",
            "attempts",
        ),
        F.when(F.isnull("error"), F.col("item_count")).alias("item_count"),
        *("error", "run_failed"),
    )


def query_fetch_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each run against the recorded API responses, and return its pages, item counts and errors."""
    return replay_runs(*read_recorded_api(spark, data_dir))


def _build_initial_requests(runs: DataFrame) -> DataFrame:
    runs = runs.withColumns(
        {
            "repo_limit": F.ifnull("repo_limit", F.lit(REPO_LIMIT)),
            "since": window_start(),
        }
    )
    repo_targets = runs.withColumn(
        "repo_name", F.explode(F.array_distinct(F.array_compact("deep_dive_repos")))
    )

    def build_requests(targets: DataFrame, source: str) -> DataFrame:
        url = first_page_url(
            source, "", F.col("org"), F.col("repo_name"), format_timestamp("since")
        )
        return targets.withColumns({"source": F.lit(source), "url": url}).select(
            *_LIST_KEYS, *SNAPSHOT_KEYS, "repo_limit", "url"
        )

    org_targets = runs.withColumn("repo_name", F.lit(None).cast("string"))
    return union_by_name(
        [
            build_requests(org_targets, REPOS),
            build_requests(repo_targets, COMMITS),
            build_requests(repo_targets, CONTRIBUTORS),
        ]
    )


def _select_final_responses(responses: DataFrame, max_attempts: int) -> DataFrame:
    """Select the response at which the client would stop retrying, per run and URL. Bodies are not shuffled."""
    status = F.col("status")
    next_url = F.nullif(F.regexp_extract("link", _NEXT_LINK_PATTERN, 1), F.lit(""))
    body = F.when(status == HTTPStatus.OK.value, F.col("body")).when(
        status == HTTPStatus.NO_CONTENT.value, "[]"
    )
    error = (
        F.when(body.isNull(), "error_status")
        .when(F.isnull("items"), "broken_body")
        .when(
            F.regexp_extract(next_url, _URL_ORIGIN_PATTERN, 0)
            != F.regexp_extract("url", _URL_ORIGIN_PATTERN, 0),
            "foreign_link",
        )
    )
    active_items = F.filter(
        "items",
        lambda item: ~(
            item["archived"].eqNullSafe(True) | item["disabled"].eqNullSafe(True)
        ),
    )
    parsed_responses = responses.withColumn(
        "items", parse_page_items(body, "archived boolean, disabled boolean")
    ).select(
        *("run_id", "response_id", "status"),
        *(
            F.regexp_replace(url, _URL_ORIGIN_PATTERN, "").alias(name)
            for name, url in (("url", "url"), ("next_url", next_url))
        ),
        F.array_size("items").cast("long").alias("item_count"),
        F.array_size(active_items).alias("active_count"),
        error.alias("error"),
        _is_transient_error().alias("is_passing"),
    )
    attempts = top_per_group(
        parsed_responses, ["run_id", "url"], ["response_id"], max_attempts, "attempts"
    )
    # Prefer the first non-transient response, falling back to the last attempt.
    priority_order = [
        "is_passing",
        F.when(F.col("is_passing"), -F.col("attempts")),
        "attempts",
    ]
    return first_per_key(attempts, ["run_id", "url"], priority_order).drop("is_passing")


def _is_transient_error() -> Column:
    status = F.col("status")
    is_throttled = F.isnotnull("rate_limit.retry_after") | (
        F.col("rate_limit.remaining").eqNullSafe(0) & F.isnotnull("rate_limit.reset")
    )
    is_retryable_status = (status == HTTPStatus.TOO_MANY_REQUESTS.value) | (
        status >= HTTPStatus.INTERNAL_SERVER_ERROR.value
    )
    return is_retryable_status | (
        (status >= HTTPStatus.BAD_REQUEST.value) & is_throttled
    )
