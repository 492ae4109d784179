"""Factories for test input rows. All names, addresses and messages in the tests are synthetic."""

import json
from datetime import UTC, date, datetime
from hashlib import sha1
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelens.schemas import TABLE_SCHEMAS
from forgelens.sources.raw_zone import with_path_keys

ORG = "acme"
EXTRACT_DATE = date(2026, 3, 16)
DEFAULT_TIMESTAMP = "2026-03-10T12:00:00Z"


def commit(
    sha,
    login="ann",
    at=DEFAULT_TIMESTAMP,
    *,
    repo="core",
    org=ORG,
    day=EXTRACT_DATE,
    account=None,
    **details,
) -> dict:
    git_author = {
        "name": details.get("name"),
        "email": details.get("email"),
        "date": at,
    }
    return {
        "sha": sha,
        "commit": {"author": git_author, "message": details.get("message")},
        "author": (
            None
            if login is None and account is None
            else {"login": login, "id": account}
        ),
        "org": org,
        "extract_date": day,
        "repo": repo,
    }


def repository(
    repo_id,
    name,
    pushed_at=DEFAULT_TIMESTAMP,
    *,
    position=None,
    org=ORG,
    day=EXTRACT_DATE,
    **fields,
) -> dict:
    return {
        "id": repo_id,
        "name": name,
        "full_name": f"{org}/{name}",
        "archived": False,
        "disabled": False,
        "pushed_at": pushed_at,
        "org": org,
        "extract_date": day,
        "list_position": repo_id if position is None else position,
        **fields,
    }


def contributor(
    position,
    login=None,
    contributions=1,
    *,
    repo="core",
    org=ORG,
    day=EXTRACT_DATE,
    **fields,
) -> dict:
    return {
        "login": login,
        "contributions": contributions,
        "type": "Anonymous" if login is None else "User",
        "org": org,
        "extract_date": day,
        "repo": repo,
        "list_position": position,
        **fields,
    }


def run(run_id=1, repos=None, *, org=ORG, day=EXTRACT_DATE, **fields) -> dict:
    started_at = datetime(day.year, day.month, day.day, 6, 0, 7, 900_000, UTC)
    return dict(
        run_id=run_id,
        org=org,
        extract_date=day,
        started_at=started_at,
        deep_dive_repos=repos,
        **fields,
    )


def page(
    source, body, page_number=1, *, repo=None, org=ORG, day=EXTRACT_DATE, minute=30
) -> dict:
    """Build a row for a raw zone page file. A non-string ``body`` is serialized as indented JSON."""
    partition_dir = f"org={org}/extract_date={day}/source={source}" + (
        "" if repo is None else f"/repo={repo}"
    )
    return file(f"{partition_dir}/page={page_number:03d}.json", body, minute)


def file(path, body="[]", minute=30) -> dict:
    text = body if isinstance(body, str) else json.dumps(body, indent=2, default=str)
    return {
        "path": path,
        "written_at": datetime(2026, 3, 16, 6, minute, tzinfo=UTC),
        "body": text,
    }


def make_sha(seed: int) -> str:
    return sha1(str(seed).encode()).hexdigest()


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Build an input table DataFrame in the format returned by the library's readers."""
    df = spark.createDataFrame(_to_arrow_table(table, rows), TABLE_SCHEMAS[table])
    return (
        with_path_keys(df)
        if table == "raw_pages"
        else df.withColumnRenamed("repo", "repo_name")
    )


def append_rows(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Append one Parquet file to each given input table, and create any other missing tables as empty."""
    for table in TABLE_SCHEMAS:
        table_dir = data_dir / f"{table}.parquet"
        if table in rows_by_table or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write to a hidden file and rename it so a running stream never reads a partial file.
            temp_file = table_dir / ".draft"
            pq.write_table(
                _to_arrow_table(table, rows_by_table.get(table, [])), temp_file
            )
            temp_file.rename(
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def read_files_recursively(root: Path) -> dict[str, str]:
    """Return the text of every file under ``root``, keyed by relative path."""
    return {
        path.relative_to(root).as_posix(): path.read_text()
        for path in root.rglob("*")
        if path.is_file()
    }


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    )
