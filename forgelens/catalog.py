"""Query discovery and lookup by name.

A query is a function ``query_<name>(spark, data_dir)`` in ``plans`` or ``streaming``. If it can be
expressed in SQL, ``sql/<name>.sql`` next to the module holds the DuckDB equivalent, built on the views in
``plans/shared_views.sql``. That SQL documents the query and serves as the reference in tests.
For approximate or model-based queries, a differently named SQL file covers the exact part of the result.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from forgelens import plans, streaming

Query = Callable[..., DataFrame]

_PREFIX = "query_"


def all_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            queries |= {
                name.removeprefix(_PREFIX): item
                for name, item in members.items()
                if name.startswith(_PREFIX)
            }
    return dict(sorted(queries.items()))


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB statement over the input tables, or None if it has none."""
    return read_module_sql(
        inspect.getmodule(query), query.__name__.removeprefix(_PREFIX)
    )


def read_module_sql(module: ModuleType, name: str) -> str | None:
    """Read ``sql/<name>.sql`` next to a module, or return None if the file does not exist."""
    sql_file = resources.files(module) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text(encoding="utf-8")
    return (
        with_shared_views(sql)
        if module.__name__.startswith((plans.__name__, streaming.__name__))
        else sql
    )


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to produce a single statement over the input tables."""
    shared_views = (resources.files(plans) / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_views}SELECT * FROM (\n{statement})"
