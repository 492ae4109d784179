"""Execute extraction runs against the live REST API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.defaults import PAGE_SIZE
from forgelens.functions.page_json import parse_page_items_lossless
from forgelens.functions.times import format_timestamp
from forgelens.operators.joins import union_by_name
from forgelens.plans.extraction.pages import PAGE_KEYS, repository_pages, with_page_path
from forgelens.plans.extraction.runs import get_repos_in_scope
from forgelens.plans.layers.bronze import arrival_position
from forgelens.schemas import (
    COMMITS,
    CONTRIBUTORS,
    RECORD_FIELDS,
    REPOS,
    SNAPSHOT_KEYS,
    SNAPSHOT_REPO_KEYS,
    SOURCES,
)
from forgelens.sources.rest_api import API_URL, ApiClient, fetch_lists

# URL template per source. Format arguments: 1 base URL, 2 organisation, 3 page size, 4 repository, 5 since.
_ENDPOINTS = {
    REPOS: "%1$s/orgs/%2$s/repos?per_page=%3$d&type=public&sort=pushed&direction=desc",
    COMMITS: "%1$s/repos/%2$s/%4$s/commits?per_page=%3$d&since=%5$s",
    CONTRIBUTORS: "%1$s/repos/%2$s/%4$s/contributors?per_page=%3$d&anon=true",
}


def first_page_url(
    source: str, api_url: Column | str, org: Column, *repo_and_since: Column
) -> Column:
    """Build the URL of the first page of the source's endpoint."""
    return F.format_string(
        _ENDPOINTS[source], F.lit(api_url), org, F.lit(PAGE_SIZE), *repo_and_since
    )


def fetch_api_pages(
    runs: DataFrame,
    client: ApiClient,
    api_url: Column | str = API_URL,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Fetch all API pages for the runs, returning each page's keys, ``url`` and raw ``body``.

    Repository lists are fetched first, because a run with no explicit repositories covers the whole list.
    ``api_url`` may be a per-snapshot column expression, for organisations on different hosts. Any
    error response fails the job before anything is landed.
    """

    def build_requests(targets: DataFrame, source: str, *url_args: Column) -> DataFrame:
        url = first_page_url(source, api_url, _url_encode("org"), *url_args)
        return targets.select(
            *SNAPSHOT_REPO_KEYS, F.lit(source).alias("source"), url.alias("url")
        )

    repo_list_runs = (
        runs if REPOS in sources else runs.filter(F.isnull("deep_dive_repos"))
    )
    repo_list_runs = repo_list_runs.withColumn("repo_name", F.lit(None).cast("string"))
    fetched = [fetch_lists(build_requests(repo_list_runs, REPOS), client)]

    scoped_repos = get_repos_in_scope(
        runs, _repo_records(fetched[0]).withColumnRenamed("name", "repo_name")
    )
    url_args = (_url_encode("repo_name"), _url_encode(format_timestamp("since")))
    repo_requests = [
        build_requests(scoped_repos, source, *url_args)
        for source in sources
        if source != REPOS
    ]
    if repo_requests:
        fetched.append(fetch_lists(union_by_name(repo_requests), client))
    return (
        union_by_name(fetched)
        .filter(F.col("source").isin(*sources))
        .select(*PAGE_KEYS, "url", "body")
    )


def api_snapshot_pages(
    runs: DataFrame,
    client: ApiClient,
    api_url: Column | str = API_URL,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Return the pages to land: unmodified commit and contributor pages, and the selected repositories repaginated."""
    fetched = fetch_api_pages(runs, client, api_url, sources)
    is_repo_list = F.col("source") == REPOS
    pages = [
        repository_pages(_repo_records(fetched.filter(is_repo_list)), runs),
        with_page_path(fetched.filter(~is_repo_list)),
    ]
    return union_by_name(df.select(*PAGE_KEYS, "path", "body") for df in pages)


def _repo_records(pages: DataFrame) -> DataFrame:
    """Parse pages into repository records, keeping the full JSON so fields outside the schema are not lost."""
    records = pages.select(
        *SNAPSHOT_KEYS,
        "page",
        F.posexplode(parse_page_items_lossless(F.col("body"))).alias("index", "record")
    )
    parsed = records.withColumn("fields", F.from_json("record", RECORD_FIELDS[REPOS]))
    return parsed.select(
        *SNAPSHOT_KEYS,
        "record",
        "fields.*",
        arrival_position(F.col("page"), F.col("index"))
    )


def _url_encode(text: Column | str) -> Column:
    return F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
