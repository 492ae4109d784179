"""Tests that queries with equivalent SQL match DuckDB's results, and that all queries handle empty input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from forgelens.catalog import all_queries, get_equivalent_sql
from tests.compare import assert_matches_sql, collect_sorted_rows

QUERIES = all_queries()
CASES = [
    *(
        (name, dataset)
        for name in QUERIES
        if get_equivalent_sql(QUERIES[name])
        for dataset in ("sample", "odd")
    ),
    *((name, "empty") for name in QUERIES),
]


@pytest.fixture(scope="module")
def outcomes(
    request, spark, sample_dir, odd_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Yield a future per selected case. Cases run concurrently because one small query leaves most cores idle."""

    def check_query(name: str, dataset: str) -> None:
        data_dir = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}[dataset]
        result_df = QUERIES[name](spark, data_dir)
        if dataset == "empty":
            assert collect_sorted_rows(result_df) == []
        else:
            assert_matches_sql(result_df, data_dir, get_equivalent_sql(QUERIES[name]))

    selected_cases = [
        test.callspec.params["case"]
        for test in request.session.items
        if test.function is test_query
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(check_query, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(outcomes, case):
    outcomes[case].result()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in QUERIES.items()
        if not query.__doc__ or f"`{name}`" not in query_docs
    ] == []
