"""Tests for the CRF against brute-force enumeration, and for quality scores on held-out synthetic documents."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from riskweave.llm.crf import LinearChainCrf, fit_crf
from riskweave.llm.line_quality import fit_line_quality, score_quality
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text

RNG = np.random.default_rng(1)
CRF = LinearChainCrf(RNG.normal(size=3), RNG.normal(size=(2, 2)))
FEATURES = RNG.normal(size=(10, 3))
LABELS = RNG.integers(2, size=10)
BOUNDS = np.array([0, 1, 7, 10])


def path_probabilities(features):
    paths = np.array(list(product((0, 1), repeat=len(features))))
    weights = np.exp(
        paths @ features @ CRF.weights
        + CRF.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    return paths, weights / weights.sum()


def line(seed, is_good):
    words = generate_text(seed, 10 + seed % 30).split()
    low_quality_lines = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ]
    return (
        " ".join(words).capitalize() + "."
        if is_good
        else random.Random(seed).choice(low_quality_lines)
    )


def text(seed, is_good):
    return "\n".join(
        line(10 * seed + line_no, is_good) for line_no in range(1 + seed % 5)
    )


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            *((doc_id, text(doc_id, doc_id % 3)) for doc_id in range(200)),
            *EDGE_CASE_ROWS,
        ],
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 1),
        (1, 1),
        (900, 0),
        (901, 1),
        (12345, 0),
    ]
    return fit_line_quality(
        docs_df,
        labels(
            spark,
            [
                *((doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)),
                *edge_case_labels,
            ],
        ),
    )


def test_marginals_and_likelihood_match_brute_force():
    marginals, loss = [], 0.0
    for start, end in pairwise(BOUNDS):
        paths, probabilities = path_probabilities(FEATURES[start:end])
        marginals += list(probabilities @ paths)
        loss -= np.log(probabilities[(paths == LABELS[start:end]).all(axis=1)][0])
    assert CRF.marginals(FEATURES, np.repeat(BOUNDS, 2)) == pytest.approx(marginals)
    assert CRF.loss(FEATURES, LABELS, BOUNDS)[0] == pytest.approx(loss)


def test_gradient_matches_finite_differences():
    loss, gradient = CRF.loss(FEATURES, LABELS, BOUNDS)
    steps = 1e-6 * np.eye(7)
    perturbed_crfs = [
        LinearChainCrf(CRF.weights + step[:3], CRF.transitions + step[3:].reshape(2, 2))
        for step in steps
    ]
    numerical_gradient = [
        (crf.loss(FEATURES, LABELS, BOUNDS)[0] - loss) / 1e-6 for crf in perturbed_crfs
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_fit_converges_to_optimum():
    crf = fit_crf(FEATURES, LABELS, BOUNDS)
    regularized_gradient = crf.loss(FEATURES, LABELS, BOUNDS)[1] + np.append(
        crf.weights, crf.transitions
    )
    assert np.abs(regularized_gradient).max() < 0.02


def test_classifies_held_out_documents(spark, model):
    scores = score_quality(
        documents(
            spark, [(doc_id, text(doc_id, doc_id % 2)) for doc_id in range(300, 400)]
        ),
        model,
    ).collect()
    assert all((row.score >= 0.5) == row.doc_id % 2 for row in scores)


def test_document_score_is_length_weighted_mean_of_line_marginals(spark, model):
    lines = [
        line(1, True),
        line(2, True),
        "",
        line(3, False),
        line(4, False),
        line(5, False),
    ]
    (row,) = score_quality(documents(spark, [(1, "\n".join(lines))]), model).collect()
    assert [(scored.line_no, scored.good) for scored in row.lines] == [
        (0, True),
        (1, True),
        (3, False),
        (4, False),
        (5, False),
    ]
    lengths = [len(line_text.replace(" ", "")) for line_text in lines if line_text]
    assert row.score == pytest.approx(
        np.average([scored.marginal for scored in row.lines], weights=lengths)
    )


def test_scores_edge_case_rows(spark, model):
    rows = score_quality(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert to_multiset([row.doc_id] for row in rows) == to_multiset(
        [doc_id] for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert {
        (row.score, len(row.lines)) for row in rows if row.doc_id in range(900, 905)
    } == {(0, 0)}


def test_returns_neutral_score_without_training_labels(spark):
    untrained_model = fit_line_quality(documents(spark, []), labels(spark, []))
    assert (
        score_quality(documents(spark, [(1, "some words")]), untrained_model)
        .first()
        .score
        == 0.5
    )
    assert score_quality(documents(spark, []), untrained_model).collect() == []
