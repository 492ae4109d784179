"""Quality rules, run as a cascade that rejects a text at the first rule it fails.

Rule order affects only the cost, never which texts are kept. The order is chosen by profiling a sample: the rule with
the most rejections per CPU second runs first.
"""

import time
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm.arrays import Batches, factorize, group_min, split_batches
from forgelens.llm.corpus import read_documents, text_or_empty
from forgelens.llm.words import byte_class, count_bytes, count_words

SAMPLE_FRACTION = 0.01


def _repeated_lines(texts: pa.Array, in_characters: bool) -> np.ndarray:
    """Count each text's non-blank lines that duplicate an earlier line, or sum their lengths if ``in_characters``."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    text_indices = split.value_parent_indices().to_numpy()
    line_indices = np.arange(len(lines))
    is_duplicate = line_indices > group_min(
        factorize(factorize(lines) * len(texts) + text_indices), line_indices
    )
    lengths = pc.utf8_length(
        pc.ascii_trim_whitespace(lines.filter(is_duplicate))
    ).to_numpy()
    return np.bincount(
        text_indices[is_duplicate],
        lengths if in_characters else lengths > 0,
        len(texts),
    ).astype(np.int64)


def _words_in_repeated_triples(texts: pa.Array) -> np.ndarray:
    """Count the words covered by word trigrams that occur more than once in the same text."""
    split = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(split.flatten()).to_numpy() > 0
    word_ids = factorize(split.flatten())[is_word]
    text_indices = split.value_parent_indices().to_numpy()[is_word]
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    vocab_size = word_ids.max(initial=0) + 1
    bigrams = factorize(word_ids[starts] * vocab_size + word_ids[starts + 1])
    trigrams = factorize(
        (bigrams * vocab_size + word_ids[starts + 2]) * len(texts)
        + text_indices[starts]
    )
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    return np.bincount(
        text_indices[np.unique(repeated_starts[:, None] + np.arange(3))],
        minlength=len(texts),
    )


# Per-text metrics. Bytes 0x80 to 0xBF are UTF-8 continuation bytes, so excluding them counts code points.
METRICS: dict[str, Callable[[pa.Array], np.ndarray]] = {
    "n_words": count_words,
    "word_chars": partial(
        count_bytes, counted=byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
    ),
    "n_symbols": partial(count_bytes, counted=byte_class(rb"[#*$%&|<>]")),
    "n_capitals": partial(count_bytes, counted=byte_class(rb"[A-Z]")),
    "n_letters": partial(count_bytes, counted=byte_class(rb"[A-Za-z\xC0-\xFF]")),
    "n_dup_lines": partial(_repeated_lines, in_characters=False),
    "dup_line_chars": partial(_repeated_lines, in_characters=True),
    "n_repeat_words": _words_in_repeated_triples,
}


class Rule(NamedTuple):
    """A quality rule. The ``rejects`` predicate takes one array for each metric named in ``measures``."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., np.ndarray]


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda words: words < 50),
    Rule(
        "repeated_phrases",
        ("n_repeat_words", "n_words"),
        lambda repeated, words: 2 * repeated > words,
    ),
)
RULES = (
    *BASE_RULES,
    Rule(
        "symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > words
    ),
    Rule(
        "shouting",
        ("n_capitals", "word_chars"),
        lambda capitals, chars: 5 * capitals > 2 * chars,
    ),
    Rule(
        "few_letters",
        ("n_letters", "word_chars"),
        lambda letters, chars: 2 * letters < chars,
    ),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, words: (chars < 2 * words) | (chars > 15 * words),
    ),
    Rule(
        "repeated_lines",
        ("dup_line_chars", "word_chars"),
        lambda repeated, chars: 2 * repeated > chars,
    ),
)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Run each ``rule`` independently on a sample and return its ``rejected`` count and CPU ``seconds``."""

    def profile_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            stats = []
            for rule in rules:
                start_time = time.process_time()
                num_rejected = rule.rejects(
                    *(METRICS[name](batch["text"]) for name in rule.measures)
                ).sum()
                stats.append(
                    {
                        "rule": rule.name,
                        "rejected": num_rejected,
                        "seconds": time.process_time() - start_time,
                    }
                )
            yield pa.RecordBatch.from_pylist(stats)

    sample = docs.select(text_or_empty().alias("text")).sample(fraction, seed=0)
    stats = sample.mapInArrow(
        profile_batches, "rule string, rejected long, seconds double"
    )
    return stats.groupBy("rule").agg(
        F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")
    )


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, fraction: float = SAMPLE_FRACTION
) -> list[Rule]:
    """Sort rules by descending rejections per second on a sample. Ties (e.g. an empty sample) keep the input order."""
    profile = profile_rules(docs, rules, fraction)
    rejections_per_second = dict(
        profile.select("rule", F.try_divide("rejected", "seconds")).collect()
    )
    return sorted(rules, key=lambda rule: -(rejections_per_second.get(rule.name) or 0))


def verdict(rules: Sequence[Rule], report: Sequence[str] = ()) -> Column:
    """Evaluate ``text`` into a struct of ``rejected_by`` (the first failed rule, or null) and the ``report`` metrics.

    Other metrics are computed at most once, and only for texts that reach a rule that needs them.
    """
    fields = ["rejected_by", *report]

    def evaluate_batch(texts: pa.Array) -> pa.StructArray:
        reported_metrics = {name: METRICS[name](texts) for name in report}
        rejected_by = np.full(len(texts), None)
        active_indices, metric_cache = np.arange(len(texts)), dict(reported_metrics)
        for rule in rules:
            metric_cache |= {
                name: METRICS[name](texts)
                for name in rule.measures
                if name not in metric_cache
            }
            passed = ~rule.rejects(*(metric_cache[name] for name in rule.measures))
            if not passed.all():
                rejected_by[active_indices[~passed]] = rule.name
                active_indices, texts = active_indices[passed], texts.filter(passed)
                metric_cache = {
                    name: values[passed] for name, values in metric_cache.items()
                }
        return pa.StructArray.from_arrays(
            [pa.array(rejected_by, pa.string()), *reported_metrics.values()], fields
        )

    @F.arrow_udf(
        ", ".join(["rejected_by string", *(f"{name} long" for name in report)])
    )
    def run_cascade(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                evaluate_batch(batch["text"])
                for batch in split_batches([pa.record_batch({"text": texts})])
            ]
        )

    return run_cascade(text_or_empty())


def evaluate_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, its ``rejected_by`` rule, the metrics in ``report`` and a ``kept`` flag.

    Every row, including duplicates and rows with a null id, is evaluated independently on its full text, without a
    shuffle. Null text is treated as empty and is therefore too short. If several rules fail, the one reported depends
    on the profiled rule order. Other columns are ignored, and empty input returns no rows.
    """
    evaluated = docs.select(
        "doc_id", verdict(order_rules(docs, rules), report).alias("verdict")
    )
    return evaluated.select(
        "doc_id", "verdict.*", F.isnull("verdict.rejected_by").alias("kept")
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` would keep, preserving all columns regardless of name."""
    return docs.filter(verdict(order_rules(docs, rules))["rejected_by"].isNull())


def query_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it is too short or repetitive, and whether it passes all rules."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    too_short, repetitive = (
        rule.rejects(*map(F.col, rule.measures)) for rule in BASE_RULES
    )
    evaluated = evaluate_documents(read_documents(spark, data_dir), report=report)
    return evaluated.select(
        "doc_id", *report, (too_short | repetitive).alias("base_failed"), "kept"
    )
