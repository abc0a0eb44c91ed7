"""Tests for Kneser-Ney models against the textbook recursion, and for language ID on held-out synthetic text."""

import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from riskweave.llm.language import (
    _build_models,
    drop_rejected,
    fit_language_identifier,
    identify_languages,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text

KNOWN_LANGUAGES = ("north", "south")


def cross_entropy(train_texts, text, order):
    def extract_ngrams(raw_text):
        padded = " " * (order - 1) + raw_text + " "
        return [padded[start : start + order] for start in range(len(raw_text) + 1)]

    counts = {
        order: Counter(
            ngram for train_text in train_texts for ngram in extract_ngrams(train_text)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        n1, n2 = (
            list(ngram_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -np.mean([np.log2(probability(ngram)) for ngram in extract_ngrams(text)])


@pytest.fixture(scope="module")
def identifier(spark):
    labelled_rows = [
        (
            doc_id,
            generate_text(doc_id, 80, KNOWN_LANGUAGES[doc_id % 2]),
            KNOWN_LANGUAGES[doc_id % 2],
        )
        for doc_id in range(200)
    ]
    edge_case_rows = [
        (1, None, "north"),
        (None, "", "silent"),
        (2, generate_text(2, 500, "east"), None),
    ]
    return fit_language_identifier(
        documents(spark, labelled_rows + edge_case_rows), min_share=0.001
    )


def test_cross_entropy_matches_reference_recursion(spark):
    train_texts = [generate_text(seed, 20) for seed in range(5)]
    texts = [generate_text(9, 15), "zzz ka", "k"]
    model = fit_language_identifier(
        documents(spark, [(0, text, "north") for text in train_texts]), order=3
    )
    noisy_texts = [f" 12 {text.upper().replace(' ', ', ')}!" for text in texts]
    actual = sorted(
        identify_languages(documents(spark, enumerate(noisy_texts)), model).collect()
    )
    assert [row.cross_entropy for row in actual] == pytest.approx(
        [cross_entropy(train_texts, text, 3) for text in texts]
    )


@pytest.mark.parametrize("context", ["   ", "kar", "xka", "xyz"])
def test_pruned_model_probabilities_sum_to_one(identifier, context):
    ngrams = np.array(
        [[*map(ord, context), char] for char in range(1 << 16)], np.uint32
    )
    assert identifier.models["north"].probabilities(ngrams).sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown_language(spark, identifier):
    languages = [*KNOWN_LANGUAGES, "east"] * 20
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(500 + doc_id, 5 + doc_id, language))
            for doc_id, language in enumerate(languages)
        ],
    )
    for row in identify_languages(docs_df, identifier).collect():
        language = languages[row.doc_id]
        assert row.lang_pred in KNOWN_LANGUAGES and row.rejected == (
            row.score < 0.5
        ) == (language == "east")
        assert row.rejected or row.lang_pred == language


def test_texts_without_letters_are_undetermined_and_dropped(spark, identifier):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    rows = identify_languages(docs_df, identifier).collect()
    expected_undetermined = [
        (doc_id, "und", 0, None, True)
        for doc_id, text in EDGE_CASE_ROWS
        if not any(map(str.isalpha, text or ""))
    ]
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert to_multiset(row for row in rows if row.lang_pred == "und") == to_multiset(
        expected_undetermined
    )
    accepted_df = drop_rejected(docs_df, identifier)
    assert accepted_df.dtypes == docs_df.dtypes
    assert to_multiset(accepted_df.select("doc_id")) == to_multiset(
        [row.doc_id] for row in rows if not row.rejected
    )


def test_breaks_ties_alphabetically_by_language(spark):
    tied_identifier = fit_language_identifier(
        documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    )
    assert (
        identify_languages(documents(spark, [(1, "same")]), tied_identifier)
        .first()
        .lang_pred
        == "a"
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_identifier = fit_language_identifier(documents(spark, []))
    assert identify_languages(
        documents(spark, [(1, "words")]), empty_identifier
    ).collect() == [(1, "und", 0, None, False)]
    assert identify_languages(documents(spark, []), empty_identifier).collect() == []


def test_retains_rare_ngrams_as_corpus_grows(spark):
    def fit_ngram_hashes(num_copies):
        rows = [
            (0, "quizzy jackdaw", "north"),
            *[(1, generate_text(1, 2000), "north")] * num_copies,
        ]
        return set(
            fit_language_identifier(documents(spark, rows))
            .models["north"]
            .masses.hashes
        )

    assert fit_ngram_hashes(40) == fit_ngram_hashes(1)


def test_build_models_peak_memory_stays_close_to_model_size():
    ngrams = [
        "".join(chars)
        for length in (1, 4)
        for chars in product("abcdefghijklmnож梦𠀀", repeat=length)
    ]
    columns = {
        "lang": np.repeat(KNOWN_LANGUAGES, len(ngrams)),
        "trial": [False] * 2 * len(ngrams),
        "gram": ngrams * 2,
    }
    masses = pa.table({**columns, "mass": np.repeat([0.01, 0.02], len(ngrams))})
    tracemalloc.start()
    try:
        models = _build_models(masses)[False]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 * len(masses)
    assert [len(set(model.masses.hashes)) for model in models.values()] == [
        len(ngrams)
    ] * 2
    probabilities = [
        models[lang].probabilities(np.array([[ord("𠀀")]], np.uint32))[0]
        for lang in KNOWN_LANGUAGES
    ]
    assert probabilities == pytest.approx(
        [mass + (1 - 18 * mass) / 2**16 for mass in (0.01, 0.02)]
    )
