"""Language identification using interpolated Kneser-Ney character models (Chen and Goodman, 1999), with rejection.

Spark counts the character n-grams of all labelled documents and derives the continuation counts. Each language model
is stored as two sorted hash arrays. A text is assigned the language with the lowest cross-entropy, in bits per
character, and is rejected if that exceeds the language's calibrated threshold.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskweave.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    decode_code_points,
    group_sums,
    to_list_array,
    map_texts,
    sigmoid,
    iter_text_slices,
    limit_arrow_batch_size,
    to_utf8_bytes,
)
from riskweave.llm.frames import document_id, store, sanitized_text
from riskweave.sources.tables import collect_bounded, records_to_df

UNDETERMINED = "und"
# Bits per character under the uniform base distribution.
_UNIFORM_BITS = 16.0
_MAX_LANGUAGES = 500
_HOLDOUT_MODULUS = 10
_NGRAM_BATCH_SIZE = 10_000
_SPACE = ord(" ")


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= HASH_MULTIPLIER
        hashes += column
    return hashes


def _hash_ngrams(ngrams: pa.Array) -> np.ndarray:
    """Hash variable-length n-grams, returning a two-row array of n-gram hashes and context hashes."""
    chars = decode_code_points(to_utf8_bytes(ngrams)[0])
    lengths = pc.utf8_length(ngrams).to_numpy()
    starts = sizes_to_offsets(lengths)[:-1]
    hashes = np.empty((2, len(ngrams)), np.uint64)
    for length in np.unique(lengths):
        mask = lengths == length
        rows = chars[starts[mask, None] + np.arange(length)]
        hashes[:, mask] = _hash_rows(rows), _hash_rows(rows[:, :-1])
    return hashes


class Ngrams:
    """Dictionary-encoded character n-grams for a batch of texts, one ending at each character.

    Letters and marks are lowercased, and each run of other characters is collapsed to one space. ``codes`` holds the
    ID of each n-gram, ``bounds`` the per-text offsets into ``codes``, and ``distinct`` the code points for each ID.
    Texts in different ``groups`` never share IDs, and ``texts`` maps each ID to the index of a text containing it.
    """

    def __init__(
        self, texts: pa.Array, order: int, groups: np.ndarray | None = None
    ) -> None:
        padded = pc.binary_join_element_wise(texts, "", " ")
        chars = decode_code_points(to_utf8_bytes(padded)[0])
        offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        char_map = np.full(chars.max() + 1, _SPACE, np.uint32)
        is_letter = np.zeros(chars.max() + 1, bool)
        for char in map(chr, np.flatnonzero(np.bincount(chars))):
            if unicodedata.category(char)[0] in "LM":
                char_map[ord(char)], is_letter[ord(char)] = (
                    ord(char.lower()[0]),
                    char.isalpha(),
                )
        self.has_letter = np.logical_or.reduceat(is_letter.take(chars), offsets[:-1])
        chars = char_map.take(chars)
        keep_mask = chars != _SPACE
        keep_mask |= np.roll(keep_mask, 1)
        self.bounds = sizes_to_offsets(group_sums(keep_mask, offsets))

        # Left-pad each text with spaces so that no context overlaps the previous text.
        pad_positions = np.repeat(self.bounds, order)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.insert(chars[keep_mask], pad_positions, _SPACE), order
        )
        window_indices = np.flatnonzero(
            np.insert(np.ones(self.bounds[-1], bool), pad_positions, False)[order - 1 :]
        )
        hashes = _hash_rows(windows)[window_indices]
        if groups is not None:
            hashes = hashes * HASH_MULTIPLIER + np.repeat(
                groups.astype(np.uint64), np.diff(self.bounds)
            )
        self.codes, unique_hashes = pd.factorize(hashes, size_hint=1 << 16)
        example_indices = np.empty(len(unique_hashes), np.int64)
        example_indices[self.codes] = np.arange(len(hashes))
        self.distinct, self.texts = (
            windows[window_indices[example_indices]],
            np.searchsorted(self.bounds, example_indices, "right") - 1,
        )


@dataclass(frozen=True)
class SortedLookupTable:
    """Lookup table from hashes to numeric values, backed by binary search over a sorted array."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash in ``keys``, or ``default`` where it is missing."""
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharNgramModel:
    """Character n-gram model for one language, with discounted n-gram probabilities and per-context backoff weights."""

    masses: SortedLookupTable
    backoffs: SortedLookupTable

    @classmethod
    def of(
        cls, hashes: np.ndarray, contexts: np.ndarray, masses: np.ndarray
    ) -> CharNgramModel:
        """Build a model from hashed n-grams of all orders. A context's remaining mass becomes its backoff weight."""
        order = np.argsort(hashes)
        contexts, context_ids = np.unique(contexts[order], return_inverse=True)
        backoff_weights = np.maximum(
            1 - np.bincount(context_ids, masses[order]), np.finfo(float).eps
        )
        return cls(
            SortedLookupTable(hashes[order], masses[order]),
            SortedLookupTable(contexts, backoff_weights),
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each row's last code point given the preceding ones."""
        probs = np.full(len(ngrams), 2**-_UNIFORM_BITS)
        for length in range(1, ngrams.shape[1] + 1):
            suffixes = ngrams[:, -length:]
            probs = (
                self.masses.get(_hash_rows(suffixes), 0)
                + self.backoffs.get(_hash_rows(suffixes[:, :-1]), 1) * probs
            )
        return probs


def _compute_cross_entropies(
    ngrams: Ngrams, models: Mapping[str, CharNgramModel]
) -> np.ndarray:
    """Return the cross-entropy, in bits per character, of each text (rows) under each model (columns)."""
    neg_log_probs = (
        -np.log2(model.probabilities(ngrams.distinct)) for model in models.values()
    )
    total_bits = np.column_stack(
        [group_sums(bits.take(ngrams.codes), ngrams.bounds) for bits in neg_log_probs]
    )
    return total_bits / np.maximum(np.diff(ngrams.bounds), 1)[:, None]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with median cross-entropies (``typical``) and rejection thresholds (``limits``) in model order."""

    order: int
    models: Mapping[str, CharNgramModel]
    typical: np.ndarray
    limits: np.ndarray

    def identify(self, texts: pa.Array) -> list:
        """Return the predicted language, score, cross-entropy and rejection flag for each text."""
        ngrams = Ngrams(texts, self.order)
        if not self.models:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
                ~ngrams.has_letter,
            ]
        entropies = _compute_cross_entropies(ngrams, self.models)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        # Characters are strongly correlated, so scale the log-likelihood ratios by the square root of the text length.
        posterior = 1 / np.exp2(
            (min_entropy[:, None] - entropies)
            * np.sqrt(np.diff(ngrams.bounds))[:, None]
        ).sum(axis=1)
        fit_score = sigmoid(
            4
            * (self.limits[best_idx] - min_entropy)
            / np.maximum(self.limits - self.typical, 0.1)[best_idx]
        )
        return [
            np.where(
                ngrams.has_letter,
                np.array(list(self.models), object)[best_idx],
                UNDETERMINED,
            ),
            posterior * fit_score * ngrams.has_letter,
            pa.array(min_entropy, mask=~ngrams.has_letter),
            ~ngrams.has_letter | (min_entropy > self.limits[best_idx]),
        ]


def _count_ngrams(labelled_docs: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams, grouped by ``lang`` and the ``held_back`` holdout flag."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in iter_text_slices(batches):
            groups = 2 * labels[
                "lang"
            ].dictionary_encode().indices.to_numpy() + np.asarray(labels["held_back"])
            ngrams = Ngrams(texts, order, groups)
            ngram_strings = pa.array(
                np.ascontiguousarray(ngrams.distinct)
                .view(f"U{order}")
                .ravel()
                .tolist(),
                pa.string(),
            )
            counts = pa.array(np.bincount(ngrams.codes))
            yield labels.take(ngrams.texts).append_column(
                "gram", ngram_strings
            ).append_column("count", counts)

    limit_arrow_batch_size(labelled_docs.sparkSession)
    partial_counts = labelled_docs.mapInArrow(
        count_partition, "lang string, held_back boolean, gram string, count long"
    )
    return partial_counts.groupBy("lang", "held_back", "gram").agg(
        F.sum("count").alias("count")
    )


def _estimate_models(
    counts: DataFrame, order: int, min_share: float
) -> dict[bool, dict[str, CharNgramModel]]:
    """Estimate the final models from all documents (key ``False``) and trial models without the holdout (``True``)."""
    model_keys = ["lang", "trial"]
    model_counts = counts.withColumn(
        "trial", expr("explode(if(held_back, array(false), array(false, true)))")
    )
    suffixes = model_counts.withColumn("n", explode(sequence(lit(1), lit(order))))
    suffixes = suffixes.selectExpr(
        *model_keys, "n", "right(gram, n) gram", "right(gram, n + 1) longer", "count"
    )
    # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
    weight = when(col("n") == order, F.sum("count")).otherwise(count_distinct("longer"))
    ngrams = store(
        suffixes.groupBy(*model_keys, "n", "gram").agg(
            F.sum("count").alias("count"), weight.alias("weight")
        )
    )

    n1, n2 = (count_if(col("weight") == frequency) + 1 for frequency in (1, 2))
    agg_exprs = (n1 / (n1 + 2 * n2)).alias("discount"), F.sum("count").alias(
        "characters"
    )
    order_stats = collect_bounded(
        ngrams.groupBy(*model_keys, "n").agg(*agg_exprs), 2 * _MAX_LANGUAGES * order
    )
    schema = "lang string, trial boolean, n int, discount double, characters long"
    order_stats = broadcast(
        records_to_df(
            counts.sparkSession, (row.asDict() for row in order_stats), schema
        )
    )

    ngrams = ngrams.withColumn("context", expr("left(gram, n - 1)"))
    context_totals = ngrams.groupBy(*model_keys, "context").agg(
        F.sum("weight").alias("total")
    )
    frequent_ngrams = ngrams.join(order_stats, [*model_keys, "n"]).where(
        col("count") >= min_share * col("characters")
    )
    masses = frequent_ngrams.join(context_totals, [*model_keys, "context"]).selectExpr(
        *model_keys, "gram", "(weight - discount) / total mass"
    )
    return _build_models(masses.toArrow())


def _build_models(masses: pa.Table) -> dict[bool, dict[str, CharNgramModel]]:
    """Build models keyed by ``trial`` and ``lang``, hashing n-grams in batches without creating Python strings."""
    chunks = defaultdict(list)
    for batch in masses.to_batches(_NGRAM_BATCH_SIZE):
        langs, columns = batch["lang"].dictionary_encode(), (
            *_hash_ngrams(batch["gram"]),
            batch["mass"].to_numpy(),
        )
        groups = 2 * langs.indices.to_numpy() + np.asarray(batch["trial"])
        for group in np.unique(groups).tolist():
            mask = groups == group
            chunks[langs.dictionary[group // 2].as_py(), bool(group % 2)].append(
                [column[mask] for column in columns]
            )
    models = {False: {}, True: {}}
    for lang, is_trial in sorted(chunks):
        models[is_trial][lang] = CharNgramModel.of(
            *map(np.concatenate, zip(*chunks.pop((lang, is_trial))))
        )
    return models


def _calibrate_thresholds(
    holdout_docs: DataFrame,
    trial_models: Mapping[str, CharNgramModel],
    order: int,
    false_rejection_rate: float,
) -> dict[str, tuple[float, float]]:
    """Return the median cross-entropy and rejection threshold for each language with holdout documents."""

    def score_batch(texts: pa.Array) -> list:
        ngrams = Ngrams(texts, order)
        entropies = _compute_cross_entropies(ngrams, trial_models)[ngrams.has_letter]
        return [
            to_list_array(
                entropies.ravel(),
                sizes_to_offsets(ngrams.has_letter * len(trial_models)),
            )
        ]

    scored = map_texts(
        holdout_docs.select("lang", "text"), lambda: score_batch, "bits array<double>"
    )
    entropy_by_model = explode(map_from_arrays(lit(list(trial_models)), "bits")).alias(
        "model", "bits"
    )
    # Rounding leaves a few thousand distinct values, which makes exact percentiles cheap.
    percentiles = percentile(
        ceil(col("bits") * 100) / 100, [0.5, 1 - false_rejection_rate]
    )
    stats_df = (
        scored.select("lang", entropy_by_model)
        .groupBy("model", col("model") == col("lang"))
        .agg(percentiles)
    )
    stats = {
        (lang, is_same_lang): values
        for lang, is_same_lang, values in collect_bounded(
            stats_df, 2 * len(trial_models)
        )
    }
    return {
        lang: (
            median,
            max(
                upper_percentile,
                (median + stats.get((lang, False), [_UNIFORM_BITS])[0]) / 2,
            ),
        )
        for (lang, is_same_lang), (median, upper_percentile) in stats.items()
        if is_same_lang
    }


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    min_share: float = 0.0,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Fit a model for each non-null ``lang`` (up to 500) on all its documents. Duplicate rows count each time.

    Models keep every n-gram by default. Setting ``min_share`` prunes those with a lower relative frequency, leaving at
    most ``order / min_share``. A language's rejection threshold is the midpoint between the median cross-entropies of
    its own texts and of other languages' texts, raised if needed to reject at most ``false_rejection_rate`` of its own.
    Both are measured on a 10% holdout set, using trial models fitted without it. A language with too little data to
    calibrate rejects only texts that score worse than the uniform baseline.
    """
    is_holdout = (pmod(xxhash64(sanitized_text()), lit(_HOLDOUT_MODULUS)) == 0).alias(
        "held_back"
    )
    labelled_docs = docs.where("lang is not null").select(
        col("lang").cast("string"), is_holdout, sanitized_text()
    )
    models = _estimate_models(_count_ngrams(labelled_docs, order), order, min_share)
    calibration = (
        _calibrate_thresholds(
            labelled_docs.where("held_back"), models[True], order, false_rejection_rate
        )
        if models[True]
        else {}
    )
    entropy_stats = np.array(
        [calibration.get(lang, (0.0, _UNIFORM_BITS)) for lang in models[False]]
    ).reshape(-1, 2)
    return LanguageIdentifier(
        order, models[False], entropy_stats[:, 0], entropy_stats[:, 1]
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` (bits) and ``rejected`` for each row.

    Rejected texts still report their closest language, and ties are broken alphabetically. Texts that are null or have
    no letters are labelled ``und``, score 0 and are rejected. An identifier with no models labels every text ``und``
    but rejects only those that are null or have no letters. Each prediction depends only on the row's own text.
    """
    output_schema = (
        "lang_pred string, score double, cross_entropy double, rejected boolean"
    )
    return map_texts(
        docs.select(document_id(), sanitized_text()),
        lambda: identifier.identify,
        output_schema,
    )


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, preserving all input columns. Does not shuffle."""

    def is_rejected(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [identifier.identify(text_slice)[-1] for _, text_slice in slices]
            )
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.where(~arrow_udf(is_rejected, "boolean")(sanitized_text()))
