"""Tests for quality metrics against a Python reference, and for rule ordering and short-circuiting."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from forgelens.llm import quality
from forgelens.llm.corpus import read_labels
from tests.compare import collect_sorted_rows
from tests.llm.samples import corpus, generate_text, load_sample_texts

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.text("ab é#\n\n  \t\r\x0b\x1c\xa0\x00🦀", max_size=60),
        min_size=1,
        max_size=5,
    )
)
def test_metrics_match_python_reference(texts):
    batch = pa.array(["cut off", *texts])[1:]
    assert list(
        zip(*(quality.METRICS[name](batch) for name in METRIC_COLUMNS))
    ) == list(map(measured, texts))


def test_quality_query_matches_reference_metrics_and_labels(spark, sample_dir):
    evaluated_df = quality.query_quality_rules(spark, sample_dir)
    expected = [
        (doc_id, *measured(text))
        for doc_id, text in sorted(load_sample_texts(sample_dir).items())
    ]
    actual = collect_sorted_rows(evaluated_df)
    assert [row[:-1] for row in actual] == [
        (*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in expected
    ]

    labels = dict(
        collect_sorted_rows(read_labels(spark, sample_dir), "doc_id", "quality")
    )
    assert all(
        kept == (labels[doc_id] and not failed)
        for doc_id, *_, failed, kept in actual
        if doc_id in labels
    )


def test_edge_case_rows_are_evaluated_independently(spark):
    rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (2, generate_text(2, 49)),
        (3, None),
        (4, ""),
        (None, generate_text(5)),
    ]
    rows += [
        (6, generate_text(6, 300_000)),
        (7, generate_text(7).upper()),
        (8, generate_text(8).replace(" ", " | ")),
        (9, "to be or " * 40),
    ]
    docs_df = corpus(spark, rows)

    assert collect_sorted_rows(
        quality.evaluate_documents(docs_df).filter("kept"), "doc_id"
    ) == [(None,), (1,), (1,), (6,)]
    assert collect_sorted_rows(
        quality.drop_low_quality(docs_df)
    ) == collect_sorted_rows(docs_df.filter("doc_id IS NULL OR doc_id IN (1, 6)"))
    assert quality.drop_low_quality(corpus(spark, [])).isEmpty()


def test_rules_are_ordered_by_rejections_per_unit_cost(spark):
    def slow_predicate(word_counts):
        np.sort(np.random.default_rng(0).random(2_000_000))
        return word_counts > 0

    rules = [
        quality.Rule("never", ("n_words",), lambda word_counts: word_counts < 0),
        quality.Rule("costly", ("n_words",), slow_predicate),
        quality.Rule("cheap", ("n_words",), lambda word_counts: word_counts > 0),
    ]
    docs_df = corpus(spark, {doc_id: generate_text(doc_id) for doc_id in range(20)})
    assert [
        rule.name for rule in quality.order_rules(docs_df, rules, fraction=1.0)
    ] == ["cheap", "costly", "never"]


def test_cascade_short_circuits_on_rejection(spark):
    def reject_batch_if_any_short(char_counts):
        return np.full(len(char_counts), (char_counts < 100).any())

    cascade = [
        quality.BASE_RULES[0],
        quality.Rule("later", ("word_chars",), reject_batch_if_any_short),
    ]
    docs_df = corpus(spark, {1: "too short", 2: generate_text(2)}, partitions=1)
    assert collect_sorted_rows(
        docs_df.select("doc_id", quality.verdict(cascade)["rejected_by"])
    ) == [(1, "too_short"), (2, None)]
