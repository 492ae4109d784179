"""Incremental sessionisation of commits by author, including merging sessions bridged by a late commit.

Spark's session windows only emit results after the watermark passes, and do not support distinct counts.
Instead, commits are stored by hour, and each micro-batch recomputes only the sessions adjacent to its commits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelens.operators.joins import join_skewed
from forgelens.operators.sessions import with_session_start
from forgelens.plans.layers.silver import flatten_commits
from forgelens.sources.scratch import scratch_path, staged
from forgelens.sources.stored_table import StoredTable
from forgelens.sources.tables import stream_table
from forgelens.streaming.dedup import deduplicate_rows
from forgelens.streaming.runner import await_all, start_update_stream

SESSION_GAP_SECONDS = 3_600

_AUTHOR_KEYS = ["org", "author_login"]
_EVENT_COLUMNS = [*_AUTHOR_KEYS, "commit_timestamp", "repo_name", "sha"]
_AUTHOR_HOUR_KEYS = [*_AUTHOR_KEYS, "hour"]
_SESSION_KEYS = [*_AUTHOR_KEYS, "session_start"]


def author_sessions(commits: DataFrame) -> DataFrame:
    """Aggregate commits into sessions per organisation and author. A gap of over an hour starts a new session."""
    events = with_session_start(
        commits, _AUTHOR_KEYS, "commit_timestamp", SESSION_GAP_SECONDS
    )
    return events.groupBy(*_AUTHOR_KEYS, "session_start").agg(
        F.max("commit_timestamp").alias("session_end"),
        F.count_distinct("sha").alias("commit_count"),
        F.count_distinct("repo_name").alias("repo_count"),
    )


def session_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the session table. Sessions merged or extended by a late commit are replaced by the recomputed one."""
    schema = (
        "org string, author_login string, session_start timestamp, session_end timestamp, "
        "commit_count bigint, repo_count bigint"
    )
    return StoredTable(
        spark, f"{warehouse}/live_author_sessions", _SESSION_KEYS, schema, bucketed=True
    )


def start_author_sessions(
    raw_commits: DataFrame, warehouse: str, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains :func:`session_table`. Commits without a timestamp or login are dropped."""
    spark = raw_commits.sparkSession
    sessions = session_table(spark, warehouse)
    schema = "org string, author_login string, hour bigint, commit_timestamp timestamp, repo_name string, sha string"
    keys = [*_AUTHOR_HOUR_KEYS, "commit_timestamp", "repo_name", "sha"]
    events = StoredTable(
        spark, f"{warehouse}/live_session_commits", keys, schema, bucketed=True
    )

    def update_sessions(new_commits: DataFrame, batch_id: int) -> None:
        new_commits = new_commits.withColumn("hour", _hour_bucket("commit_timestamp"))
        existing_sessions = sessions.lookup(
            new_commits, on=_AUTHOR_KEYS, before=batch_id
        )
        with staged(
            _get_adjacent_session_hours(existing_sessions, new_commits), spark
        ) as affected_hours:
            existing_commits = events.lookup(
                affected_hours, on=_AUTHOR_HOUR_KEYS, before=batch_id
            )
            updated_sessions = author_sessions(
                existing_commits.unionByName(new_commits)
            )
            sessions.replace_once(
                updated_sessions,
                batch_id,
                clear=affected_hours.select(_SESSION_KEYS).distinct(),
            )
        events.replace_once(new_commits, batch_id)

    commits = deduplicate_rows(
        flatten_commits(raw_commits).select(_EVENT_COLUMNS).dropna()
    )
    return start_update_stream(
        commits, update_sessions, warehouse, "author_sessions", interval
    )


def query_stream_author_sessions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Process all available commits and return each author's sessions."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    await_all(
        start_author_sessions(stream_table(spark, data_dir, "raw_commits"), warehouse)
    )
    return session_table(spark, warehouse).read()


def _get_adjacent_session_hours(
    sessions: DataFrame, new_commits: DataFrame
) -> DataFrame:
    """Return all hour buckets of the sessions that overlap or are adjacent to a new commit's hour bucket.

    An author's sessions are more than an hour apart, so all of their commits in a bucket belong to one session.
    """
    session_hours = sessions.select(
        *_SESSION_KEYS,
        F.explode(
            F.sequence(_hour_bucket("session_start"), _hour_bucket("session_end"))
        ).alias("hour"),
    )
    adjacent_hours = new_commits.select(
        *_AUTHOR_KEYS,
        F.explode(F.sequence(F.col("hour") - 1, F.col("hour") + 1)).alias("hour"),
    )
    adjacent_sessions = (
        join_skewed(
            session_hours, adjacent_hours.distinct(), _AUTHOR_HOUR_KEYS, "left_semi"
        )
        .select(_SESSION_KEYS)
        .distinct()
    )
    return join_skewed(session_hours, adjacent_sessions, _SESSION_KEYS, "left_semi")


def _hour_bucket(timestamp_column: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_column) / SESSION_GAP_SECONDS)
