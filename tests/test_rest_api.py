"""Tests for the API client and the fetch job, using mock responses."""

import json
from dataclasses import replace
from functools import partial
from io import BytesIO
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext

from forgelens.plans.extraction.fetching import api_snapshot_pages, fetch_api_pages
from forgelens.plans.extraction.landing import land_snapshot
from forgelens.sources import rest_api
from forgelens.sources.raw_zone import RawZone
from forgelens.sources.rest_api import ApiClient, ApiError, Response, fetch_lists
from tests.compare import collect_sorted_rows
from tests.records import EXTRACT_DATE, read_files_recursively, make_input_df, run

# Dummy test values; neither the host nor the token is real.
HOST = "https://api.invalid"
TOKEN = "made-up-token"


def make_scripted_client(*responses: Response | OSError) -> tuple[ApiClient, list]:
    """Return a client that receives the given responses in order, and a list that records its requests."""
    requests = []

    def transport(url, headers, timeout):
        requests.append((url, headers))
        response = responses[len(requests) - 1]
        if isinstance(response, OSError):
            raise response
        return response

    return ApiClient(TOKEN, backoff_seconds=0, transport=transport), requests


def make_paginated_client(
    pages_by_path: dict[str, list[list]], last_page: int | None = None
) -> ApiClient:
    """Return a client for a mock API that serves the given pages and reports ``last_page`` in its Link header."""

    def transport(url, headers, timeout):
        parsed_url = urlsplit(url)
        if parsed_url.path not in pages_by_path:
            return Response(404, '{"message": "Not Found"}')
        pages = pages_by_path[parsed_url.path]
        page_number = int(parse_qs(parsed_url.query).get("page", [1])[0])
        link_targets = (
            {"next": page_number + 1, "last": last_page}
            if page_number < len(pages)
            else {}
        )
        links = [
            f'<{HOST}{parsed_url.path}?per_page=9&page={target}>; rel="{rel}"'
            for rel, target in link_targets.items()
            if target
        ]
        return Response(
            200, json.dumps(pages[page_number - 1]), {"link": ", ".join(links)}
        )

    return ApiClient(TOKEN, connections=3, transport=transport)


def test_client_follows_next_links_with_bearer_token():
    client, requests = make_scripted_client(
        Response(200, "[1]", {"link": f'<{HOST}/b?x=1,2>; rel="next"'}),
        Response(200, "[2]"),
    )

    assert [response.body for _, response in client.follow(f"{HOST}/a")] == [
        "[1]",
        "[2]",
    ]
    assert [url for url, _ in requests] == [f"{HOST}/a", f"{HOST}/b?x=1,2"]
    assert all(headers["Authorization"] == f"Bearer {TOKEN}" for _, headers in requests)
    assert TOKEN not in repr(client)


def test_token_is_not_sent_to_another_host():
    client, requests = make_scripted_client(
        Response(200, "[]", {"link": '<https://elsewhere.invalid/b>; rel="next"'})
    )
    with pytest.raises(ApiError, match="Refusing"):
        list(client.follow(f"{HOST}/a"))
    assert len(requests) == 1


@pytest.mark.parametrize(
    "answer",
    [Response(401, "{}"), Response(403, "{}"), Response(200, '{"message": "later"}')],
)
def test_non_retryable_error_fails_immediately(answer):
    client, requests = make_scripted_client(answer)
    with pytest.raises(ApiError, match=str(answer.status)):
        client.get(HOST)
    assert len(requests) == 1


@pytest.mark.parametrize(
    "passing_trouble",
    [
        Response(502, ""),
        Response(403, "", {"retry-after": "0"}),
        Response(403, "", {"x-ratelimit-remaining": "0", "x-ratelimit-reset": "1"}),
        TimeoutError("timed out"),
    ],
)
def test_transient_errors_are_retried_up_to_max_attempts(passing_trouble):
    client, _ = make_scripted_client(passing_trouble, Response(200, "[]"))
    assert client.get(HOST).body == "[]"

    client, requests = make_scripted_client(*[passing_trouble] * 9)
    with pytest.raises(ApiError):
        client.get(HOST)
    assert len(requests) == client.attempts


def test_no_content_response_returns_empty_page():
    assert make_scripted_client(Response(204, ""))[0].get(HOST).body == "[]"


def test_http_errors_become_responses_and_redirects_omit_token(monkeypatch):
    def raise_rate_limit_error(request, timeout):
        assert request.headers == {} and request.unredirected_hdrs == {
            "Authorization": TOKEN
        }
        raise HTTPError(
            request.full_url, 429, "slow down", {"Retry-After": "3"}, BytesIO(b"{}")
        )

    monkeypatch.setattr(rest_api, "urlopen", raise_rate_limit_error)
    assert rest_api.http_get(HOST, {"Authorization": TOKEN}, 1) == Response(
        429, "{}", {"retry-after": "3"}
    )


@pytest.mark.parametrize(
    "last_page", [None, 47, 22], ids=["end unknown", "end known", "list has grown"]
)
def test_pagination_fetches_each_page_once(spark, last_page):
    client = make_paginated_client(
        {"/long": [[i] for i in range(1, 48)], "/short": [[]]}, last_page
    )
    endpoints_df = spark.createDataFrame(
        [("long", f"{HOST}/long"), ("short", f"{HOST}/short")],
        "name string, url string",
    )

    expected = [*(("long", i, f"[{i}]") for i in range(1, 48)), ("short", 1, "[]")]
    assert (
        collect_sorted_rows(fetch_lists(endpoints_df, client), "name", "page", "body")
        == expected
    )


def test_task_retry_does_not_duplicate_pages(spark):
    client = make_paginated_client({"/long": [[i] for i in range(1, 9)]})

    def fail_on_first_attempt(url, headers, timeout):
        if url.endswith("page=5") and TaskContext.get().attemptNumber() == 0:
            raise MemoryError
        return client.transport(url, headers, timeout)

    endpoints_df = spark.createDataFrame([(f"{HOST}/long",)], "url string")
    fetched_df = fetch_lists(
        endpoints_df, replace(client, transport=fail_on_first_attempt)
    )
    assert collect_sorted_rows(fetched_df, "page") == [(i,) for i in range(1, 9)]


def test_pages_fetched_per_task_are_bounded(spark, monkeypatch):
    def respond_with_task_id(url, headers, timeout):
        return Response(200, f"[{TaskContext.get().taskAttemptId()}]")

    monkeypatch.setattr(rest_api, "PAGES_PER_TASK", 10)
    endpoints_df = spark.createDataFrame(
        [(f"{HOST}/{i}",) for i in range(80)], "url string"
    )
    pages_per_task_df = (
        fetch_lists(
            endpoints_df,
            ApiClient(TOKEN, connections=2, transport=respond_with_task_id),
        )
        .groupBy("body")
        .count()
    )
    counts = [count for (count,) in collect_sorted_rows(pages_per_task_df, "count")]
    assert sum(counts) == 80 and max(counts) <= 20


def test_pagination_cycle_fails_job(spark):
    def respond_with_cyclic_link(url, headers, timeout):
        return Response(200, "[]", {"link": f'<{HOST}/list?after=x>; rel="next"'})

    with pytest.raises(ApiError, match="lead back"):
        fetch_lists(
            spark.createDataFrame([(f"{HOST}/list",)], "url string"),
            ApiClient(TOKEN, transport=respond_with_cyclic_link),
        )


@pytest.fixture
def organisation() -> ApiClient:
    repo_pages = [
        [{"id": 1, "name": "a b", "pushed_at": "2026-01-01T00:00:00Z"}],
        [
            {
                "id": 2,
                "name": "core",
                "pushed_at": "2026-03-01T00:00:00Z",
                "topics": ["kept"],
            }
        ],
    ]
    pages_by_path = {"/orgs/acme/repos": repo_pages}
    for name in ("a%20b", "core"):
        pages_by_path[f"/repos/acme/{name}/commits"] = [[{"sha": "1"}], [{"sha": "2"}]]
        pages_by_path[f"/repos/acme/{name}/contributors"] = [
            [{"type": "Anonymous"}, {"login": "ann"}]
        ]
    return make_paginated_client(pages_by_path)


def test_run_requests_public_repos_commit_window_and_anonymous_contributors(
    spark, organisation
):
    fetched_df = fetch_api_pages(
        make_input_df(spark, "extraction_runs", [run(repos=["a b"])]),
        organisation,
        HOST,
    )
    assert [
        url for (url,) in collect_sorted_rows(fetched_df.filter("page = 1"), "url")
    ] == [
        f"{HOST}/orgs/acme/repos?per_page=100&type=public&sort=pushed&direction=desc",
        f"{HOST}/repos/acme/a%20b/commits?per_page=100&since=2026-02-14T06%3A00%3A07Z",
        f"{HOST}/repos/acme/a%20b/contributors?per_page=100&anon=true",
    ]


def test_api_extraction_preserves_fields_not_in_schema(spark, tmp_path, organisation):
    runs_df = make_input_df(spark, "extraction_runs", [run(repo_limit=1)])
    fetch_pages = partial(api_snapshot_pages, client=organisation, api_url=HOST)
    summary_df = land_snapshot(RawZone(spark, str(tmp_path)), runs_df, fetch_pages)

    repos_json = read_files_recursively(tmp_path)[
        f"org=acme/extract_date={EXTRACT_DATE}/source=repos/page=001.json"
    ]
    assert [record["topics"] for record in json.loads(repos_json)] == [["kept"]]
    assert collect_sorted_rows(summary_df, "source", "repo_name", "item_count") == [
        *(
            (source, repo, 2)
            for source in ("commits", "contributors")
            for repo in ("a b", "core")
        ),
        ("repos", None, 1),
    ]


def test_no_files_are_written_if_any_request_fails(spark, tmp_path, organisation):
    runs_df = make_input_df(spark, "extraction_runs", [run(repos=["core", "absent"])])
    fetch_pages = partial(api_snapshot_pages, client=organisation, api_url=HOST)
    with pytest.raises(Exception, match="answered 404"):
        land_snapshot(RawZone(spark, str(tmp_path)), runs_df, fetch_pages)
    assert read_files_recursively(tmp_path) == {}
