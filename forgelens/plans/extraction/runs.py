"""Define extraction runs and select the source records in their scope.

A run is a row with a ``run_id``, the target ``org`` and ``extract_date``, ``started_at``, and
the optional ``repo_limit``, ``window_days``, ``deep_dive_repos`` and ``since``. Jobs take a DataFrame of
runs, so one job can extract any number of organisations.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.defaults import REPO_LIMIT, WINDOW_DAYS
from forgelens.functions.times import SECONDS_PER_DAY, parse_instant
from forgelens.operators.joins import join_skewed
from forgelens.operators.pruning import key_ranges
from forgelens.operators.ranking import first_per_key, map_side_limit, top_per_group
from forgelens.schemas import SNAPSHOT_KEYS, SNAPSHOT_REPO_KEYS, TABLE_SCHEMAS


def create_single_run(
    spark: SparkSession,
    org: str,
    extract_date: date | None = None,
    repositories: Sequence[str] | None = None,
    repo_limit: int | None = None,
    window_days: int | None = None,
    started_at: datetime | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Create a DataFrame with one run, by default dated today in UTC and covering all repositories.

    ``started_at`` defaults to the current time for today's run, and to midnight UTC for any other date.
    An explicit ``since`` overrides ``window_days``, and is treated as UTC if it has no time zone.
    """
    now = datetime.now(UTC)
    extract_date = extract_date or (started_at or now).astimezone(UTC).date()
    started_at = started_at or (
        now
        if extract_date == now.date()
        else datetime.combine(extract_date, time(), UTC)
    )
    repo_names = None if repositories is None else list(repositories)
    run = (
        0,
        org,
        extract_date,
        started_at,
        repo_limit,
        window_days,
        repo_names,
        since and since.isoformat(),
    )
    return spark.createDataFrame([run], TABLE_SCHEMAS["extraction_runs"]).coalesce(1)


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the run with the highest ``run_id`` for each snapshot."""
    return first_per_key(runs, SNAPSHOT_KEYS, [F.desc("run_id")])


def window_start() -> Column:
    """Return the commit window start in whole seconds: ``since`` if set, else ``started_at`` minus the lookback."""
    window_days = F.coalesce("window_days", F.lit(WINDOW_DAYS)).cast("long")
    explicit_since = F.unix_seconds(parse_instant(F.col("since")))
    return F.timestamp_seconds(
        F.coalesce(
            explicit_since, F.unix_seconds("started_at") - window_days * SECONDS_PER_DAY
        )
    ).alias("since")


def snapshot_pruning_filter(runs: DataFrame) -> Column:
    """Build a predicate that lets scans prune organisations and dates outside the runs' key ranges."""
    return key_ranges(runs, SNAPSHOT_KEYS).condition


def may_be_active() -> Column:
    """Check that neither ``archived`` nor ``disabled`` is true. Null flags pass and are handled downstream."""
    return ~(F.col("archived").eqNullSafe(True) | F.col("disabled").eqNullSafe(True))


def select_active_repos(raw_repos: DataFrame, runs: DataFrame) -> DataFrame:
    """Select each run's most recently pushed active repositories, with their rank in ``place``.

    Records are not parsed or deduplicated yet: ``pushed_at`` sorts as a string, and ties keep arrival order.
    """
    limits = runs.select(
        *SNAPSHOT_KEYS, F.coalesce("repo_limit", F.lit(REPO_LIMIT)).alias("repo_limit")
    )
    sort_keys = [F.coalesce("pushed_at", F.lit("")).desc(), "list_position"]

    def apply_limits(
        active_repos: DataFrame, run_limits: DataFrame, max_limit: int
    ) -> DataFrame:
        """Apply ``max_limit`` and then each run's limit, since only a constant limit is applied before the shuffle."""
        top_repos = top_per_group(
            active_repos, SNAPSHOT_KEYS, sort_keys, max_limit, "place"
        )
        return (
            join_skewed(top_repos, run_limits, SNAPSHOT_KEYS)
            .filter("place <= repo_limit")
            .drop("repo_limit")
        )

    active_repos = raw_repos.filter(may_be_active())
    limit = F.col("repo_limit")
    is_small = limit <= map_side_limit(runs.sparkSession)
    max_small_limit, max_large_limit = limits.agg(
        F.max(F.when(is_small, limit)), F.max(F.when(~is_small, limit))
    ).first()
    selected = apply_limits(
        active_repos, limits.filter(is_small), max(max_small_limit or 0, 0)
    )
    if max_large_limit is None:
        return selected
    # Limits above the map-side threshold need a full sort, so process those snapshots separately.
    large_limits = limits.filter(~is_small)
    return selected.unionByName(
        apply_limits(
            join_skewed(active_repos, large_limits, SNAPSHOT_KEYS, "left_semi"),
            large_limits,
            max_large_limit,
        )
    )


def get_repos_in_scope(runs: DataFrame, offered: DataFrame) -> DataFrame:
    """Return one row per run and in-scope repository, with ``since`` and the source record count in ``offered``.

    A null ``deep_dive_repos`` includes every repository that has source records.
    """
    explicit_repos = runs.select(
        *SNAPSHOT_KEYS,
        F.explode("deep_dive_repos").alias("repo_name"),
        F.lit(True).alias("is_named")
    )
    repos = (
        explicit_repos.unionByName(
            offered.select(SNAPSHOT_REPO_KEYS), allowMissingColumns=True
        )
        .groupBy(SNAPSHOT_REPO_KEYS)
        .agg(
            F.count_if(F.isnull("is_named")).alias("offered"),
            F.bool_or("is_named").alias("is_named"),
        )
    )
    scopes = runs.select(
        *SNAPSHOT_KEYS, window_start(), F.isnull("deep_dive_repos").alias("lists_all")
    )
    scoped_repos = join_skewed(repos, scopes, SNAPSHOT_KEYS).filter(
        "repo_name IS NOT NULL AND (is_named OR lists_all)"
    )
    return scoped_repos.select(*SNAPSHOT_REPO_KEYS, "since", "offered")


def scope_to_repos(records: DataFrame, listed: DataFrame) -> DataFrame:
    """Filter records to the repositories in ``listed``."""
    return join_skewed(
        records, listed.select(SNAPSHOT_REPO_KEYS), SNAPSHOT_REPO_KEYS, "left_semi"
    )


def commits_in_window(raw_commits: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the ``listed`` repositories' commits authored at or after ``since``, dropping undated commits."""
    is_in_window = parse_instant(F.col("commit.author.date")) >= F.col("since")
    return (
        join_skewed(raw_commits, listed.drop("offered"), SNAPSHOT_REPO_KEYS)
        .filter(is_in_window)
        .drop("since")
    )
