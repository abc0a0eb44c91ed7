"""Repetition quality filters, based on the fraction of a text covered by duplicate n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskweave.llm.arrays import (
    HASH_MULTIPLIER,
    TextLayout,
    byte_lookup_table,
    group_sums,
    map_texts,
    offsets_to_group_ids,
    splitmix64,
    to_string_array,
    factorize_strings,
)
from riskweave.llm.frames import document_id, sanitized_text

_SYMBOL_BYTES = byte_lookup_table(b"#*$%&|<>")
_REPEAT_WINDOW_WORDS = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for rejecting a text as too short or too repetitive.

    ``max_repeat_percent`` caps the percentage of words in repeated 3-word windows, including the first occurrence.
    Coverage is the fraction of word characters inside a line, or an n-gram of the given length, that occurred earlier
    in the text. Short n-grams recur in any long prose, so their thresholds are higher.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_coverage: float = 0.3
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.7, 3: 0.45, 5: 0.35, 8: 0.3, 10: 0.3}
    )


def _duplicate_mask(codes: np.ndarray) -> np.ndarray:
    """Flag values that occurred earlier. ``codes`` must be assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _iter_repeated_ngrams(
    layout: TextLayout, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length and the start positions of n-grams repeated within a text, with and without first occurrences.

    A rolling hash is extended by one word per length, only at positions that were repeated at the previous length.
    """
    text_ids = offsets_to_group_ids(layout.text_words)
    word_hashes = splitmix64(factorize_strings(layout.words))
    text_ends = layout.text_words[1:][text_ids]
    starts = np.arange(len(word_hashes))
    hashes = splitmix64(~text_ids)
    for length in range(1, max_length + 1):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * HASH_MULTIPLIER + word_hashes[starts + length - 1]
        codes = pd.factorize(hashes)[0]
        is_repeated = np.bincount(codes)[codes] > 1
        yield length, starts[is_repeated], starts[_duplicate_mask(codes)]
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]


def _coverage_mask(starts: np.ndarray, length: int, num_words: int) -> np.ndarray:
    mask = np.zeros(num_words, bool)
    for shift in range(length):
        mask[starts + shift] = True
    return mask


def _compute_repetition_metrics(
    lengths: list[int], texts: pa.Array
) -> list[np.ndarray]:
    layout = TextLayout(texts)
    word_lengths = layout.word_lengths()
    word_chars = group_sums(word_lengths, layout.text_words)

    line_ids = factorize_strings(to_string_array(layout.data, layout.line_bytes))
    line_chars = group_sums(word_lengths, layout.line_words)
    is_dup_line = _duplicate_mask(
        pd.factorize(offsets_to_group_ids(layout.text_lines) << 32 | line_ids)[0]
    ) & (line_chars > 0)
    covered_chars = [group_sums(line_chars * is_dup_line, layout.text_lines)]

    for length, repeated_starts, duplicate_starts in _iter_repeated_ngrams(
        layout, max([_REPEAT_WINDOW_WORDS, *lengths])
    ):
        if length == _REPEAT_WINDOW_WORDS:
            repeat_words = group_sums(
                _coverage_mask(repeated_starts, length, len(word_lengths)),
                layout.text_words,
            )
        if length in lengths:
            covered_chars.append(
                group_sums(
                    word_lengths
                    * _coverage_mask(duplicate_starts, length, len(word_lengths)),
                    layout.text_words,
                )
            )

    symbol_counts = layout.count_bytes(_SYMBOL_BYTES, layout.text_bytes)
    counts = (
        np.diff(layout.text_words),
        word_chars,
        symbol_counts,
        group_sums(is_dup_line, layout.text_lines),
        repeat_words,
    )
    return [
        *counts,
        *(covered / np.maximum(word_chars, 1) for covered in covered_chars),
    ]


def repetition_report(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return each row's counts, ``line_coverage``, ``coverage_N`` per n-gram length, and filter flags.

    ``base_failed`` flags texts with too few words or too many words in repeated windows. ``kept`` also requires every
    coverage to be at or below its threshold. Words are split on ASCII whitespace and are case-sensitive. Null or empty
    text has all-zero metrics and fails. Rows are measured independently and are not deduplicated.
    """
    lengths = sorted(limits.max_ngram_coverage)
    thresholds = {"line_coverage": limits.max_line_coverage}
    thresholds |= {
        f"coverage_{length}": limits.max_ngram_coverage[length] for length in lengths
    }
    schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in thresholds),
        ]
    )
    metrics_df = map_texts(
        docs.select(document_id(), sanitized_text()),
        lambda: partial(_compute_repetition_metrics, lengths),
        schema,
    )
    base_failed = expr(
        f"n_words < {limits.min_words} or 100 * n_repeat_words > {limits.max_repeat_percent} * n_words"
    )
    within_limits = expr(
        " and ".join(f"{name} <= {limit!r}d" for name, limit in thresholds.items())
    )
    return metrics_df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & within_limits).alias("kept"),
        *thresholds,
    )
