"""Test repetition metrics against a pure-Python n-gram counting reference."""

import re
from collections import Counter

import pytest

from riskweave.llm.repetition import RepetitionLimits, repetition_report
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def expected_repetition_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    n_chars = sum(map(len, words))
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }

    def compute_ngram_coverage(n):
        first_positions, covered_positions = {}, set()
        for start in range(len(words) - n + 1):
            if (
                first_positions.setdefault(tuple(words[start : start + n]), start)
                != start
            ):
                covered_positions.update(range(start, start + n))
        return sum(len(words[position]) for position in covered_positions) / max(
            n_chars, 1
        )

    line_coverage = sum(
        len(word) for line in duplicate_lines for word in split_words(line)
    ) / max(n_chars, 1)
    base_metrics = (
        len(words),
        n_chars,
        len(re.findall("[#*$%&|<>]", text)),
        len(duplicate_lines),
        len(repeated_positions),
    )
    return (
        *base_metrics,
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
        line_coverage,
        *map(compute_ngram_coverage, (2, 3, 5, 8, 10)),
    )


def test_metrics_match_reference_implementation(spark):
    repetitive_rows = [
        (
            seed,
            f"{generate_text(seed, 60)}\n{generate_text(seed, seed)}\n{generate_text(seed, seed)}",
        )
        for seed in range(40)
    ]
    rows = [*EDGE_CASE_ROWS, *repetitive_rows, (50, "end of one"), (51, "end of one")]
    actual_df = repetition_report(documents(spark, rows)).drop("kept")
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, *expected_repetition_metrics(text or "")) for doc_id, text in rows
    )


@pytest.mark.parametrize(("limit", "kept"), [(0.2, True), (0.19, False)])
def test_coverage_limit_is_inclusive(spark, limit, kept):
    words = [f"w{i:02}" for i in range(40)]
    docs_df = documents(
        spark, [(1, " ".join(words + words[:10])), (2, " ".join(words))]
    )
    long_doc, short_doc = sorted(
        repetition_report(
            docs_df, RepetitionLimits(max_ngram_coverage={10: limit})
        ).collect()
    )
    assert (
        long_doc.n_repeat_words,
        long_doc.coverage_10,
        long_doc.base_failed,
        long_doc.kept,
    ) == (20, 0.2, False, kept)
    assert (short_doc.base_failed, short_doc.kept) == (True, False)


def test_empty_input_returns_no_rows(spark):
    assert repetition_report(documents(spark, [])).collect() == []
