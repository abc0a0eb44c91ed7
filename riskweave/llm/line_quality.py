"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

The CRF uses shape features of each line and its two neighbors, with no lexical features, so one model works for all
space-delimited languages. A document's score is the length-weighted mean of its line marginals.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode, xxhash64

from riskweave.llm.arrays import (
    TextLayout,
    byte_lookup_table,
    group_sums,
    to_list_array,
    map_texts,
    offsets_to_group_ids,
    factorize_strings,
)
from riskweave.llm.crf import LinearChainCrf, fit_crf
from riskweave.llm.frames import document_id, sanitized_text

_SENTENCE_END_BYTES = byte_lookup_table(b".!?")
_PROSE_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = [
    byte_lookup_table(chars.encode())
    for chars in (
        string.digits,
        _PROSE_PUNCTUATION,
        "".join(set(string.punctuation) - set(_PROSE_PUNCTUATION)),
    )
]
_NUM_FEATURES = 15
_CHAIN_LINES = 32


def _extract_line_features(
    layout: TextLayout,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line indices, word character counts and feature matrix for the lines that contain words."""
    line_indices = np.flatnonzero(np.diff(layout.line_words))
    offsets = np.append(layout.line_words[line_indices], len(layout.words))
    word_counts = np.diff(offsets)
    word_lengths = layout.word_lengths()
    char_counts = group_sums(word_lengths, offsets)
    line_word_keys = offsets_to_group_ids(offsets) << 32 | factorize_strings(
        layout.words
    )
    is_consecutive_repeat, is_repeat = (
        np.diff(keys, prepend=-1) == 0
        for keys in (line_word_keys, np.sort(line_word_keys))
    )
    is_sentence_end = _SENTENCE_END_BYTES[layout.data[layout.word_ends - 1]]

    def word_fraction(mask: np.ndarray | pa.Array) -> np.ndarray:
        return group_sums(np.asarray(mask), offsets) / word_counts

    features = [
        np.log(word_counts),
        np.log(char_counts / word_counts),
        *(
            np.sqrt(
                layout.count_bytes(byte_class, layout.line_bytes)[line_indices]
                / char_counts
            )
            for byte_class in _BYTE_CLASSES
        ),
        word_fraction(pc.utf8_is_alpha(layout.words)),
        word_fraction(pc.utf8_is_lower(layout.words)),
        word_fraction(pc.utf8_is_upper(layout.words)),
        word_fraction(word_lengths == 1),
        word_fraction((word_lengths == 2) | (word_lengths == 3)),
        word_fraction(word_lengths > 20),
        word_fraction(is_sentence_end),
        word_fraction(is_consecutive_repeat),
        word_fraction(is_repeat),
        is_sentence_end[offsets[1:] - 1],
    ]
    return line_indices, char_counts, np.column_stack(features)


@dataclass(frozen=True)
class LineQualityModel:
    """A fitted CRF, with the mean and scale (``spread``) used to standardize its line features."""

    mean: np.ndarray
    spread: np.ndarray
    crf: LinearChainCrf

    def score(self, texts: pa.Array) -> list:
        """Return each text's score, plus the line number, marginal and label of each line that contains words."""
        layout = TextLayout(texts)
        line_indices, char_counts, features = _extract_line_features(layout)
        offsets = np.searchsorted(line_indices, layout.text_lines)
        marginals = self.crf.marginals(
            _add_context_features((features - self.mean) / self.spread, offsets),
            offsets,
        )
        scores = np.minimum(
            group_sums(marginals * char_counts, offsets)
            / np.maximum(group_sums(char_counts, offsets), 1),
            1,
        )
        line_numbers = (
            line_indices - layout.text_lines[offsets_to_group_ids(offsets)]
        ).astype(np.int32)
        predictions = pa.StructArray.from_arrays(
            [line_numbers, marginals, marginals >= 0.5], ["line_no", "marginal", "good"]
        )
        return [scores, to_list_array(predictions, offsets)]


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack a bias term with the current, previous and next line's features, zero-padded at chain boundaries."""
    non_empty = np.diff(offsets) > 0
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[offsets[:-1][non_empty]] = next_features[
        offsets[1:][non_empty] - 1
    ] = 0
    return np.column_stack(
        [np.ones(len(features)), features, prev_features, next_features]
    )


def _extract_feature_lists(texts: pa.Array) -> list[pa.Array]:
    layout = TextLayout(texts)
    line_indices, _, features = _extract_line_features(layout)
    feature_vectors = to_list_array(
        features.ravel(), np.arange(len(line_indices) + 1) * _NUM_FEATURES
    )
    return [
        to_list_array(feature_vectors, np.searchsorted(line_indices, layout.text_lines))
    ]


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_lines: int = 100_000,
) -> LineQualityModel:
    """Fit the CRF to ``labels`` (``doc_id`` and a ``quality`` of 0 or 1) on a bounded sample.

    The sample consists of the ``max_documents`` labeled IDs with the smallest hashes, capped at ``max_lines`` lines.
    Each line inherits its document's label. Training chains span document boundaries so the CRF sees transitions
    between good and bad text. Label rows containing a null are ignored, and conflicting labels resolve to bad. With no
    labels, every line gets a marginal of 0.5.
    """
    doc_labels = labels.select(
        document_id(), col("quality").cast("int").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        (F.min("label") > 0).cast("int").alias("label")
    )
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    )
    sample = docs.select(document_id(), sanitized_text()).join(sampled_labels, "doc_id")
    sample = sample.select(
        xxhash64("doc_id", "text").alias("draw"), "label", "text"
    ).distinct()
    features_df = map_texts(
        sample, lambda: _extract_feature_lists, "lines array<array<double>>"
    )
    lines = (
        features_df.select("draw", "label", posexplode("lines"))
        .orderBy("draw", "pos")
        .limit(max_lines)
        .toArrow()
    )

    features = (
        lines["col"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    )
    mean, scale = (
        (features.mean(axis=0), features.std(axis=0) + 0.01)
        if len(lines)
        else (0.0, 1.0)
    )
    offsets = np.append(np.arange(0, len(lines), _CHAIN_LINES), len(lines))
    crf = fit_crf(
        _add_context_features((features - mean) / scale, offsets),
        lines["label"].to_numpy(),
        offsets,
    )
    return LineQualityModel(mean, scale, crf)


def score_quality(docs: DataFrame, model: LineQualityModel) -> DataFrame:
    """Return ``doc_id``, a quality ``score`` from 0 to 1, and ``lines`` for each row.

    ``lines`` holds ``line_no``, ``marginal`` and ``good`` for each line that contains words. Null texts and texts
    without words score 0. The score depends only on the row's text, so identical texts get identical scores.
    """
    output_schema = "score double, lines array<struct<line_no: int, marginal: double, good: boolean>>"
    return map_texts(
        docs.select(document_id(), sanitized_text()), lambda: model.score, output_schema
    )
