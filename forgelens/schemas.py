"""Explicit schemas and key columns shared across tables.

Schemas are never inferred, so a field missing from every record still gets a column, and a repository
named ``007`` stays a string. Timestamps in records remain strings until the Silver layer parses them.
"""

# Key columns. A snapshot is the data extracted for one organisation on one date.
SNAPSHOT_KEYS = ["org", "extract_date"]
SNAPSHOT_REPO_KEYS = [*SNAPSHOT_KEYS, "repo_name"]
REPO_KEYS = ["org", "repo_name"]
COMMIT_KEYS = [*REPO_KEYS, "sha"]

# Source names, matching the raw zone's ``source=`` partition values.
REPOS = "repos"
COMMITS = "commits"
CONTRIBUTORS = "contributors"
SOURCES = (REPOS, COMMITS, CONTRIBUTORS)

# API record fields used in the analysis, by source.
RECORD_FIELDS = {
    REPOS: (
        "id bigint, name string, full_name string, language string, stargazers_count bigint, "
        "forks_count bigint, open_issues_count bigint, archived boolean, disabled boolean, "
        "created_at string, updated_at string, pushed_at string"
    ),
    COMMITS: (
        "sha string, "
        "commit struct<author struct<name string, email string, date string>, message string>, "
        "author struct<login string, id bigint>"
    ),
    CONTRIBUTORS: "login string, id bigint, name string, contributions bigint, type string",
}

# ``since``, the explicit start of the commit window, is optional in run tables.
_RUN_SCHEMA = (
    "run_id bigint, org string, extract_date date, started_at timestamp, "
    "repo_limit int, window_days int, deep_dive_repos array<string>, since string"
)

TABLE_SCHEMAS = {
    "raw_repos": f"{RECORD_FIELDS[REPOS]}, org string, extract_date date, list_position bigint",
    "raw_commits": f"{RECORD_FIELDS[COMMITS]}, org string, extract_date date, repo string",
    "raw_contributors": (
        f"{RECORD_FIELDS[CONTRIBUTORS]}, org string, extract_date date, repo string, list_position bigint"
    ),
    "raw_pages": "path string, written_at timestamp, body string",
    "extraction_runs": _RUN_SCHEMA,
    "api_runs": _RUN_SCHEMA,
    "api_responses": (
        "response_id bigint, run_id bigint, url string, status int, link string, "
        "rate_limit struct<limit int, remaining int, reset bigint, retry_after int>, body string"
    ),
}
