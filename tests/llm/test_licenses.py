"""Tests for the filtered join against brute-force template matching. Test notices are adapted from standard ones."""

import random

import pytest

from riskweave.llm.licenses import (
    LICENSE_TEMPLATES,
    block_stride,
    scan_licenses,
    split_words,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def brute_force_matches(text, threshold):
    words = split_words(text)
    stride = block_stride(LICENSE_TEMPLATES)
    for start in range(0, max(len(words) - stride, 1), stride):
        for template_idx, template in enumerate(LICENSE_TEMPLATES):
            template_words = set(split_words(template.text))
            containment = len(
                template_words & set(words[start : start + 2 * stride])
            ) / len(template_words)
            if containment >= threshold:
                yield start, template_idx, containment


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)

    def make_noisy_notice(seed):
        notice = [
            word
            for word in rng.choice(LICENSE_TEMPLATES).text.split()
            if rng.random() < 0.9
        ]
        return f"{generate_text(seed, rng.randrange(20))} {' '.join(notice)}"

    texts = ["\n".join(make_noisy_notice(seed) for _ in range(4)) for seed in range(60)]
    actual = sorted(
        scan_licenses(
            documents(spark, enumerate(texts)), min_containment=threshold
        ).collect()
    )
    expected = [list(brute_force_matches(text, threshold)) for text in texts]
    assert sum(map(len, expected)) > 100
    assert [list(map(tuple, row.matches)) for row in actual] == expected


def test_reports_phrase_matches_labels_and_scores(spark):
    partial_notice = (
        "Permission is granted, free of\ncharge, to any person obtaining a copy"
    )
    cases = {
        "The MIT-License; an apache\nLICENSE, the mit license": (
            9,
            3,
            1,
            7,
            ["apache", "mit"],
            ["apache", "mit"],
            1,
        ),
        "submit license, mit licensed, mit license, MİT license": (
            7,
            0,
            None,
            None,
            [],
            [],
            0,
        ),
        "Licensed under CC BY-NC 4.0.": (7, 0, None, None, [], ["cc-by-nc"], 1),
        "GNU Lesser General Public License": (5, 1, 2, 2, ["gpl"], ["gpl", "lgpl"], 1),
        partial_notice: (12, 0, None, None, [], ["mit"], 12 / 13),
        "license mit": (2, 0, None, None, [], [], 0),
    }
    actual = sorted(scan_licenses(documents(spark, enumerate(cases))).collect())
    assert [tuple(row[1:-1]) for row in actual] == list(cases.values())


def test_edge_case_rows_have_no_labels_and_duplicate_ids_are_not_merged(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (951, "All rights reserved."),
        (None, "All rights reserved."),
    ]
    result_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "n_words", "n_base", "size(labels)", "score"
    )
    expected = [
        (doc_id, len(split_words(text or "")), text == "All rights reserved.")
        for doc_id, text in rows
    ]
    assert to_multiset(result_df) == to_multiset(
        (doc_id, num_words, 0, has_notice, has_notice)
        for doc_id, num_words, has_notice in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
