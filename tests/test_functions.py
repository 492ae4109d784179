"""Tests for column expressions on timestamps, people, names, page paths and page bodies."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forgelens.functions import names, page_json, page_paths, people, times
from forgelens.plans.people.workload import coauthor_addresses
from tests.compare import collect_sorted_rows
from tests.odd_tables import MALFORMED_BODIES
from tests.odd_tables import MALFORMED_BODIES


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input string to its expected value."""

    def assert_expression_results(expression, expected: dict) -> None:
        input_df = spark.createDataFrame([(text,) for text in expected], "text string")
        assert (
            dict(
                collect_sorted_rows(input_df.select("text", expression(F.col("text"))))
            )
            == expected
        )

    return assert_expression_results


def test_timestamps_parse_to_utc_or_null(check):
    invalid_inputs = [
        None,
        "",
        "unknown",
        "10:00",
        "2026",
        "now",
        "2026-02-30T00:00:00Z",
        "2026-01-01T24:00:00Z",
    ]
    valid_cases = {
        "2026-03-09T00:30:00Z": datetime(2026, 3, 9, 0, 30),
        "2026-03-09T00:30:00+05:30": datetime(2026, 3, 8, 19),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500_000),
    }
    check(times.parse_instant, valid_cases | dict.fromkeys(invalid_inputs))


def test_weeks_start_on_monday_at_midnight_utc(check):
    expected = {
        "2026-03-08T23:59:59Z": datetime(2026, 3, 2),
        "2026-03-09T00:00:00Z": datetime(2026, 3, 9),
        "1969-12-28T23:59:59Z": datetime(1969, 12, 22),
        None: None,
    }
    check(lambda text: times.utc_week(times.parse_instant(text)), expected)


def test_months_start_at_midnight_utc(check):
    expected = {
        "2026-03-01T00:00:00Z": datetime(2026, 3, 1),
        "2026-03-01T00:00:00+01:00": datetime(2026, 2, 1),
    }
    check(lambda text: times.utc_month(times.parse_instant(text)), expected)


def test_timestamps_format_as_utc_with_second_precision(check):
    expected = {
        "2026-01-31T07:00:07.9+01:00": "2026-01-31T06:00:07Z",
        "1969-12-31T23:59:59Z": "1969-12-31T23:59:59Z",
    }
    check(lambda text: times.format_timestamp(times.parse_instant(text)), expected)


def test_bot_detection_requires_exact_suffix(check):
    check(
        people.is_person,
        {"ann": True, "x[BOT]": True, "[bot]x": True, "x[bot]": False, None: False},
    )


def test_coauthor_trailers_must_match_full_line(check):
    expected = {
        "Fix\r\n\r\nCO-AUTHORED-BY: Jo < Jo@X.example > \r\nco-authored-by:<b@x>": [
            "jo@x.example",
            "b@x",
        ],
        "Co-authored-by: <first> <second>": ["second"],
        "Co-authored-by: <a@x> and others": [],
        " Co-authored-by: <a@x>": [],
        "Fix\rCo-authored-by: <a@x>": [],
        "Co-authored-by: Jo\n<a@x>": [],
        "x" * 60_000 + "\nCo-authored-by: <last@x>": ["last@x"],
        None: [],
    }
    check(coauthor_addresses, expected)


def test_name_variants_normalize_to_same_key(check):
    expected = {
        "O'Døe, Jö": "jo odoe",
        " jo  ODOE ": "jo odoe",
        "Тивами Вальль": "вальль тивами",
        "--": "",
        None: None,
    }
    check(lambda name: names.name_key(names.tokenize_name(name)), expected)


def test_page_body_must_be_single_valid_json_array(check):
    valid_cases = {"[]": 0, ' [ {"a": [1, 2]}, {} ]\n': 2, '[{"a": "],null]}"}]': 1}
    # Synthetic bodies that are almost valid JSON arrays.
    invalid_bodies = [
        *MALFORMED_BODIES,
        "[{},]",
        '[{"a": NaN}]',
        "[],[]",
        "[],null",
        '[{"a": "\t"}]',
        '"[]"',
    ]
    check(
        page_json.item_count,
        valid_cases | dict.fromkeys([*invalid_bodies, *MALFORMED_BODIES]),
    )


def test_extract_date_is_parsed_only_from_valid_paths(check):
    expected = {
        "org=a/extract_date=2026-01-05/source=commits/repo=007/page=1.json": date(
            2026, 1, 5
        ),
        "org=a/extract_date=2026-02-30/source=repos/page=001.json": None,
        "org=a/extract_date=latest/source=repos/page=001.json": None,
        "org=a/extract_date=2026-01-05/source=repos/page=001.json.tmp": None,
        "org=a/extract_date=2026-01-05/source=repos/page=001.json\n": None,
        "copy/org=a/extract_date=2026-01-05/source=repos/page=001.json": None,
    }
    check(lambda path: page_paths.parse_path_keys(path)["extract_date"], expected)


def test_page_path_escapes_repo_name_as_single_segment(check):
    partition_dir = "org=acme/extract_date=2026-01-05/source=s"
    expected = {
        None: f"{partition_dir}/page=007.json",
        "core": f"{partition_dir}/repo=core/page=007.json",
        "../100%": f"{partition_dir}/repo=..%2F100%25/page=007.json",
    }
    org, extract_date, source, page = map(F.lit, ("acme", date(2026, 1, 5), "s", 7))
    check(
        lambda repo: page_paths.page_path(org, extract_date, source, repo, page),
        expected,
    )


def test_name_escaping_round_trip(check):
    edge_case_names = ["", "%", "%2F", "%252F", "a/b", "/%/"]
    check(
        lambda name: page_paths.unescape_name(page_paths.escape_name(name)),
        dict(zip(edge_case_names, edge_case_names)),
    )
