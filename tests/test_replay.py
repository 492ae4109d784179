"""Tests for replaying runs from recorded API responses. All URLs and responses are synthetic."""

import json
from collections import defaultdict
from datetime import timedelta

from forgelens.plans.extraction.replay import query_fetch_api_pages, replay_runs
from forgelens.sources.rest_api import ApiClient, ApiError, Response
from tests.compare import sort_rows, collect_sorted_rows
from tests.records import make_input_df, read_rows, run

HOST = "https://api.forge.example"
REPO_LIST_ENDPOINT = (
    "/orgs/{}/repos?per_page=100&type=public&sort=pushed&direction=desc"
)


def test_replay_handles_retries_limits_link_cycles_and_errors(spark):
    def make_responses(run_id: int, *pages: tuple) -> list[dict]:
        return [
            {
                "run_id": run_id,
                "url": HOST + url,
                "status": status,
                "body": body,
                "link": next_url and f'<{next_url}>; rel="next"',
            }
            for url, status, body, next_url in pages
        ]

    first_path = REPO_LIST_ENDPOINT.format("acme")
    active_repo_body = '[{"archived": null}]'
    recorded_responses = [
        *make_responses(
            1,
            (first_path, 503, "", None),
            (first_path, 200, '[{"archived": true}]', f"{HOST}/2"),
            (first_path, 500, "", None),
        ),
        *make_responses(
            1, ("/2", 200, active_repo_body, f"{HOST}/3"), ("/3", 404, "{}", None)
        ),
        *make_responses(
            2, (first_path, 200, "[]", f"{HOST}/2"), ("/2", 204, "", HOST + first_path)
        ),
        *make_responses(
            3, (first_path, 401, "[]", None), (first_path, 200, active_repo_body, None)
        ),
        *make_responses(4, (first_path, 200, "[]", "https://elsewhere.invalid/2")),
        *make_responses(5, (first_path, 200, "[{", f"{HOST}/2")),
    ]
    responses_df = make_input_df(
        spark,
        "api_responses",
        [row | {"response_id": i} for i, row in enumerate(recorded_responses)],
    )
    pages_df = replay_runs(
        make_input_df(
            spark, "api_runs", [run(run_id, [], repo_limit=1) for run_id in range(1, 7)]
        ),
        responses_df,
    )

    assert collect_sorted_rows(
        pages_df, "run_id", "page", "attempts", "item_count", "error", "run_failed"
    ) == [
        (1, 1, 2, 1, None, False),
        (1, 2, 1, 1, None, False),
        (2, 1, 1, 0, None, True),
        (2, 2, 1, 0, None, True),
        (2, 3, 1, None, "link_loop", True),
        (3, 1, 1, None, "error_status", True),
        (4, 1, 1, None, "foreign_link", True),
        (5, 1, 1, None, "broken_body", True),
        (6, 1, None, None, "no_answer", True),
    ]


def test_replayed_pages_match_api_client_results(spark, sample_dir):
    recorded_responses = defaultdict(list)
    for row in sorted(
        read_rows(sample_dir, "api_responses"), key=lambda row: row["response_id"]
    ):
        rate_limit = row["rate_limit"] or {}
        is_throttled = (
            rate_limit.get("retry_after") is not None
            or rate_limit.get("remaining") == 0
        )
        headers = {
            "link": row["link"] or "",
            "retry-after": "0" if is_throttled else "",
        }
        recorded_responses[row["run_id"], row["url"]].append(
            Response(row["status"], row["body"], headers)
        )

    def fetch_pages(run_id: int, path: str, remaining_items: float = float("inf")):
        def transport(url, headers, timeout):
            return (recorded_responses[run_id, url] or [Response(404, "")]).pop(0)

        try:
            for url, response in ApiClient(
                "", backoff_seconds=0, transport=transport
            ).follow(HOST + path):
                items = json.loads(response.body)
                yield run_id, url.removeprefix(HOST), len(items)
                remaining_items -= sum(
                    not (item.get("archived") or item.get("disabled")) for item in items
                )
                if remaining_items <= 0:
                    return
        except (ApiError, ValueError):
            return

    expected = []
    for run_config in read_rows(sample_dir, "api_runs"):
        repo_limit, window_days = (
            default if run_config[name] is None else run_config[name]
            for name, default in (("repo_limit", 200), ("window_days", 30))
        )
        since = (
            run_config["since"]
            or f"{run_config['started_at'] - timedelta(window_days):%Y-%m-%dT%H:%M:%SZ}"
        )
        expected += fetch_pages(
            run_config["run_id"],
            REPO_LIST_ENDPOINT.format(run_config["org"]),
            repo_limit,
        )
        for repo in set(run_config["deep_dive_repos"]):
            for endpoint in (
                f"commits?per_page=100&since={since}",
                "contributors?per_page=100&anon=true",
            ):
                expected += fetch_pages(
                    run_config["run_id"],
                    f"/repos/{run_config['org']}/{repo}/{endpoint}",
                )

    fetched_df = query_fetch_api_pages(spark, sample_dir).filter("error IS NULL")
    assert (
        collect_sorted_rows(fetched_df, "run_id", "url", "item_count")
        == sort_rows(expected)
        != []
    )
