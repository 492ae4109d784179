"""Small input tables covering permitted edge cases: nulls, ties, duplicates and unusual names.

All data is synthetic, including the deliberately corrupted pages.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.records import commit, contributor, file, page, repository, run, make_sha

ORGS = ["acme", "Acme", "żółw & co"]
REPOS = ["core", "CORE", "007", "1e3", "a b%20c", "up/../out", "", "\U0001f980", "～"]
LOGINS = [
    "ann",
    "Ann",
    "bo",
    "cy",
    "di",
    "ed",
    "",
    "tidy[bot]",
    "x[BOT]",
    "anonymous:Kim:1",
    "\U0001f980",
    None,
]
EMAILS = [
    "a@x.example",
    " A@X.example ",
    "b@x.example",
    "c@x.example",
    "É@x.example",
    "",
    " ",
    None,
]
NAMES = ["Kim", "Kim:1", "unknown", "Jo Doe", "Doe, Jö", "", None]
EXTRACT_DATES = [date(2026, 1, 5) + timedelta(days) for days in (0, 20, 41, 69)]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2026-02-30T00:00:00Z",
    "0000-00-00T00:00:00Z",
]
EXTREME_TIMESTAMPS = [
    "1970-01-01T00:00:00Z",
    "1969-12-28T23:59:59Z",
    "1970-01-01T00:00:00+05:30",
    "2099-06-01T12:00:00Z",
]
# Deliberately malformed: truncated, not an array, or followed by trailing content.
MALFORMED_BODIES = [
    "",
    '[{"sha": "a"',
    '{"message": "later"}',
    '[{"id": 1}] x',
    "[][]",
    "[{'id': 1}]",
    "null",
    "[{}]]",
]
MALFORMED_BODIES += ['[{"a":1}],null]} junk', '[{}]],"more":[[]', '[]],"parts":[[{}]']


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all five input tables, keyed by table name."""
    rng = Random(seed)
    snapshots = [
        (org, extract_date)
        for org in ORGS
        for extract_date in EXTRACT_DATES
        if rng.random() < 0.85
    ]
    tables = {
        "raw_repos": [
            row
            for snapshot in snapshots[1:]
            for row in _generate_repositories(rng, *snapshot)
        ],
        "raw_commits": _generate_commits(rng, snapshots[:-1]),
        "raw_contributors": [
            row
            for snapshot in snapshots[2:]
            for row in _generate_contributors(rng, *snapshot)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 230
    tables["raw_pages"] = _generate_pages(rng, tables)
    tables["extraction_runs"] = _generate_runs(
        rng, [*snapshots, *snapshots[::3], ("nobody", EXTRACT_DATES[0]), snapshots[0]]
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_timestamp(rng: Random, base_date: date, lookback_days: int) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(INVALID_TIMESTAMPS + EXTREME_TIMESTAMPS)
    time_of_day = rng.choice(
        ["00:00:00", "01:00:00", "02:00:01", "06:00:06", "06:00:07", "23:59:59"]
    )
    return f"{base_date - timedelta(rng.randrange(-1, lookback_days))}T{time_of_day}{rng.choice(['Z', 'Z', '+05:30', '-08:00'])}"


def _generate_repositories(rng: Random, org: str, extract_date: date) -> list[dict]:
    repo_count = 420 if org == ORGS[0] else 14
    flags = [False] * 12 + [True, None]
    return [
        repository(
            rng.randrange(repo_count * 2),
            rng.choice(REPOS) if position < 14 else f"r{position % 300}",
            _generate_timestamp(rng, extract_date, 2),
            position=position * 3,
            org=org,
            day=extract_date,
            language=rng.choice(["C", "c", "Unknown", None]),
            archived=rng.choice(flags),
            disabled=rng.choice(flags),
            stargazers_count=rng.choice([0, 1, 1, 7, 90, -1, None]),
            forks_count=rng.choice([0, 2, None]),
        )
        for position in range(repo_count)
    ]


def _generate_commits(rng: Random, snapshots: list[tuple]) -> list[dict]:
    rows = []
    for index in range(420):
        commit_date = rng.choice(EXTRACT_DATES)
        timestamp = _generate_timestamp(rng, commit_date, rng.choice([2, 45]))
        login = rng.choice(LOGINS)
        email = rng.choice([*EMAILS, f"{index // 3}@y.example"])
        message = rng.choice(
            [
                None,
                f"This reverts commit {make_sha(index + rng.randrange(-2, 3))}. This reverts commit {make_sha(1)}",
                f'Say "hi"\r\nCO-authored-by: X <{rng.choice(EMAILS)}> \r\nCo-authored-by: <n@x.example> no',
                f"a\rCo-authored-by: <r@x.example>\nco-authored-by: <a ><{rng.choice(EMAILS)}>",
            ]
        )
        org_repo_pairs = [
            (org, REPOS[index // 50]) for org in ORGS if rng.random() < 0.6
        ]
        org_repo_pairs.append((ORGS[0], rng.choice(REPOS)))
        for org, extract_date in snapshots:
            for repo in sorted(
                {repo for owner, repo in org_repo_pairs if owner == org}
            ):
                if extract_date >= commit_date and rng.random() < 0.55:
                    snapshot_login = login if rng.random() < 0.8 else rng.choice(LOGINS)
                    details = {
                        "email": email,
                        "message": message,
                        "name": rng.choice(NAMES),
                    }
                    account_id = rng.choice([None, index // 4])
                    snapshot_timestamp = (
                        timestamp
                        if rng.random() < 0.9
                        else _generate_timestamp(rng, commit_date, 45)
                    )
                    row = commit(
                        make_sha(index),
                        snapshot_login,
                        snapshot_timestamp,
                        repo=repo,
                        org=org,
                        day=extract_date,
                        account=account_id,
                        **details,
                    )
                    rows.append(row if rng.random() < 0.97 else {**row, "commit": None})
    return rows


def _generate_contributors(rng: Random, org: str, extract_date: date) -> list[dict]:
    return [
        contributor(
            position * 40_000 - 50_000,
            rng.choice([*LOGINS, None, None]),
            rng.choice([1, 1, 2, 50, None]),
            repo=repo,
            org=org,
            day=extract_date,
            id=rng.choice([1, 2, 3, 4, 5, None]),
            name=rng.choice(NAMES),
            type=rng.choice(["User", "Bot", "Anonymous", "anonymous", None]),
        )
        for repo in rng.sample(REPOS, 5)
        for position in range(rng.choice([1, 3, 6, 6, 205]))
    ]


def _generate_runs(rng: Random, snapshots: list[tuple]) -> list[dict]:
    repo_lists = [None, None, [], [None, "core", "core", "absent"], REPOS]
    limits = [None, None, -1, 0, 3, 101, 1_500]
    windows = [None, None, 0, 7, 30_000]
    return [
        run(
            run_id,
            rng.choice(repo_lists),
            org=org,
            day=extract_date,
            repo_limit=rng.choice(limits),
            window_days=rng.choice(windows),
        )
        for run_id, (org, extract_date) in enumerate(snapshots)
    ]


def _generate_pages(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    records_by_partition = {}
    for table, rows in tables.items():
        for row in rows:
            if row.get("repo") not in ("", "up/../out"):
                record = {
                    key: value
                    for key, value in row.items()
                    if key not in ("org", "extract_date", "repo")
                }
                extra_fields = rng.choice(
                    [
                        {},
                        {},
                        {"x": 1.5},
                        {"x": [{"y": 1}]},
                        {"x": {"y": {"z": {}}, "Y": "1"}},
                    ]
                )
                partition_key = (
                    table.removeprefix("raw_"),
                    row["org"],
                    row["extract_date"],
                    row.get("repo"),
                )
                records_by_partition.setdefault(partition_key, []).append(
                    record | extra_fields
                )
    files = [
        file("notes.txt", "uploaded by hand"),
        file("org=acme/extract_date=2026-01-05/source=repos/page=001.json.tmp"),
        *(
            page("repos", [], day=extract_date)
            for extract_date in ("latest", "2026-02-30", "2026-1-5")
        ),
        page("issues", [{"id": 1}], org="zz"),
        page("commits", [{"sha": "a"}], org="misplaced"),
        page("repos", [{"id": 1}], org="misplaced", repo="core"),
        page("repos", "[", org="only-broken"),
        page("contributors", [], 0, org="empty", repo="core"),
        page(
            "commits", [{"author": {}, "commit": {}}], 1_000, org="empty", repo="other"
        ),
    ]
    for (source, org, extract_date, repo), records in records_by_partition.items():
        for start in range(0, len(records), 100):
            body = json.dumps(
                records[start : start + 100], ensure_ascii=rng.random() < 0.5
            )
            body = body if rng.random() < 0.85 else rng.choice(MALFORMED_BODIES)
            if rng.random() < 0.95:
                minute = rng.choice([29, 30, 31])
                files.append(
                    page(
                        source,
                        body,
                        start // 100 + 1,
                        repo=repo,
                        org=org,
                        day=extract_date,
                        minute=minute,
                    )
                )
    return files
