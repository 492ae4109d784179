"""Tests for fuzzy matching of spellings that differ by a single typo."""

from itertools import product

from forgelens.operators.typos import typo_pairs
from tests.compare import collect_sorted_rows

SPELLINGS_SCHEMA = "org string, spelling string"


def test_finds_all_pairs_regardless_of_typo_position(spark):
    candidates = [
        "".join(letters)
        for length in range(11)
        for letters in product("a𠮷", repeat=length)
    ]
    search_terms = candidates[:40] + candidates[40::97]
    deletion_variants = {
        text: {text[:i] + text[i + 1 :] for i in range(len(text) + 1)}
        for text in candidates
    }
    expected = [
        (term, candidate)
        for term, candidate in product(search_terms, candidates)
        if deletion_variants[term] & deletion_variants[candidate]
    ]

    # Give each search term its own scope so that its candidates cannot pass the prefilter by matching another term.
    pairs_df = typo_pairs(
        spark.createDataFrame(
            [(text, text) for text in search_terms], SPELLINGS_SCHEMA
        ),
        spark.createDataFrame(
            list(product(search_terms, candidates)), SPELLINGS_SCHEMA
        ),
        ["org"],
        min_similarity=0,
    )
    assert collect_sorted_rows(pairs_df, "spelling", "correction") == sorted(
        (term, candidate) for term, candidate in expected if term != candidate
    )


def test_pairs_are_scoped_deduplicated_and_filtered_by_similarity(spark):
    # The names are fictional.
    search_terms = [
        ("acme", "kim joness"),
        (None, "kim joness"),
        ("acme", "a lu"),
        ("acme", "build 18"),
    ]
    candidates = [
        ("acme", "kim jones"),
        (None, "tim joness"),
        ("other", "jim joness"),
        ("acme", "a li"),
        ("acme", "build 17"),
    ]
    pairs_df = typo_pairs(
        *(
            spark.createDataFrame(rows * 2, SPELLINGS_SCHEMA)
            for rows in (search_terms, candidates)
        ),
        ["org"],
        0.8
    )
    assert collect_sorted_rows(pairs_df, "correction", "org") == [
        ("kim jones", "acme"),
        ("tim joness", None),
    ]
