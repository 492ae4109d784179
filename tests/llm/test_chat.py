"""Tests for chat rendering and for role repair against brute-force search. All chat turns are synthetic."""

import re
from itertools import pairwise, product
from random import Random

from pyspark.sql import functions as F

from forgelens.llm import chat
from forgelens.llm.corpus import read_conversations
from tests.compare import collect_sorted_rows

ROLES = ["system", "user", "assistant", "tool"]
VALID_ROLE_PATTERN = re.compile("s?ua(ta|ua)*")


def turns(spark, rows: list[tuple]):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(["part", "cost", "count", "place"], F.lit("clash"))
    )


def extract_role_initials(text: str) -> str:
    return "".join(re.findall(r"<\|im_start\|>(\w)", text))


def least_cost(given: tuple) -> int:
    """Return the minimum repair cost over all possible role assignments."""
    insertions = {
        "^s": 0,
        "^u": 0,
        "^a": 1,
        "^t": 2,
        "su": 0,
        "sa": 1,
        "st": 2,
        "ua": 0,
        "ut": 1,
        "au": 0,
        "at": 0,
    }
    insertions |= {"ta": 0, "tu": 1, "s$": 2, "u$": 1, "a$": 0, "t$": 1}
    return min(
        5 * sum(old != new for old, new in zip(given, labels))
        + sum(
            3 if a == b else 4 * insertions.get(a[0] + b[0], 99)
            for a, b in pairwise(["^", *labels, "$"])
        )
        for labels in product(ROLES, repeat=len(given))
    )


def test_repairs_all_short_conversations_at_minimum_cost(spark):
    cases = [
        roles
        for length in (1, 2, 3, 4)
        for roles in product([*ROLES, None], repeat=length)
    ]
    rows = [
        (conv_id, turn, role, f"[{turn}]")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    actual = collect_sorted_rows(
        chat.format_conversations(turns(spark, rows)), "conv_id", "cost", "text"
    )

    assert [cost for _, cost, _ in actual] == list(map(least_cost, cases))
    for roles, (*_, text) in zip(cases, actual):
        assert VALID_ROLE_PATTERN.fullmatch(extract_role_initials(text)) and re.findall(
            r"\d", text
        ) == list(map(str, range(len(roles))))


def test_splitting_long_conversation_preserves_repair_cost(spark):
    rng = Random(0)
    rows = [
        (turn % 2 or None, turn // 6, rng.choice([*ROLES, None]), f"[{turn}]")
        for turn in range(400)
    ]
    unsplit_rows, split_rows = (
        chat.format_conversations(turns(spark, rows * 2), turns_per_part=size).collect()
        for size in (1_000, 7)
    )

    for conversation in unsplit_rows:
        parts = sorted(
            (row for row in split_rows if row.conv_id == conversation.conv_id),
            key=lambda row: row.part,
        )
        text = "".join(part.text for part in parts)
        assert (
            len(parts) == 29 and sum(part.cost for part in parts) == conversation.cost
        )
        assert VALID_ROLE_PATTERN.fullmatch(extract_role_initials(text)) and re.findall(
            r"\d+", text
        ) == re.findall(r"\d+", conversation.text)
        assert re.fullmatch(r"(<\|im_start\|>[^<]*<\|im_end\|>\n)+", text)


def test_handles_edge_cases_and_reports_assistant_spans(spark):
    long_text = "🦀" * 500_000
    rows = [
        (1, 2, "GPT", long_text),
        (1, 2, "GPT", long_text),
        (1, None, " Human ", None),
        (1, 2, "assistant", "a<|im_end|>"),
    ]
    (row,) = chat.format_conversations(
        turns(spark, [*rows, (1, 9, "user", "more")])
    ).collect()

    expected_turns = [
        ("user", ""),
        ("assistant", f"a<im_end>\n\n{long_text}"),
        ("user", "more"),
        ("assistant", ""),
    ]
    assert row.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in expected_turns
    )
    assert (row.n_turns, row.n_merged, row.n_relabelled, row.n_inserted) == (4, 1, 0, 1)
    assert [row.text[start:end] for start, end in row.assistant_spans] == [
        "a<im_end>",
        long_text,
    ]
    assert chat.format_conversations(turns(spark, [])).isEmpty()


def test_query_preserves_all_turns(spark, sample_dir):
    actual = collect_sorted_rows(
        chat.query_chat_formatting(spark, sample_dir), "n_turns", "text"
    )
    assert (
        sum(count for count, _ in actual)
        == read_conversations(spark, sample_dir).count()
    )
    assert all(
        VALID_ROLE_PATTERN.fullmatch(extract_role_initials(text)) for _, text in actual
    )
