"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from riskweave.llm.near_duplicates import (
    PigeonringFilter,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    hamming_distance,
    documents,
    edited,
    groups_of,
    majority,
    generate_text,
)

ORIGINAL_TEXT = generate_text(1, 500)
ROWS = [
    *enumerate(
        [
            ORIGINAL_TEXT.upper(),
            *(edited(ORIGINAL_TEXT, seed, seed % 4) for seed in range(80)),
        ]
    ),
    *EDGE_CASE_ROWS,
]


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    return majority(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )


@pytest.fixture(scope="module")
def expected():
    rows = [(doc_id, fingerprint(text)) for doc_id, text in ROWS]
    fingerprints = {simhash for _, simhash in rows}
    groups = groups_of(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= 2
        ],
    )
    assert max(map(len, groups.values())) > 10
    return [(doc_id, simhash, groups[simhash]) for doc_id, simhash in rows]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_pigeonring_filter_has_no_false_negatives(max_distance):
    ring_filter = PigeonringFilter(max_distance, 2 * max_distance + 1)
    bit_diffs = np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in combinations(range(64), max_distance)
        ],
        np.uint64,
    )
    retained = set()
    for start, key_mask in enumerate(ring_filter.chain_masks(ring_filter.key_length)):
        candidates = bit_diffs[bit_diffs & np.uint64(key_mask) == 0]
        retained.update(
            candidates[
                ring_filter.survivors(candidates, np.full(len(candidates), start))
            ].tolist()
        )
    assert retained == set(bit_diffs.tolist())


def test_chain_check_prunes_pair_with_same_bucket_key():
    third_segment_diff = np.array([0b11 << 30], np.uint64)
    assert not len(PigeonringFilter(2, 5).survivors(third_segment_diff, np.array([0])))


def test_links_bucket_spanning_multiple_batches():
    entries = pa.record_batch(
        {
            "bucket": [1, 2, 2, 2],
            "mask_no": [0] * 4,
            "fingerprint": [9, 0, 1 << 62, 7 << 55],
        }
    )
    links = pa.Table.from_batches(
        PigeonringFilter(2, 5).link_partition(
            iter([entries[:2], entries[2:3], entries[3:]])
        )
    )
    assert links.to_pylist() == [{"a": 1 << 62, "b": 0}]


def test_groups_match_brute_force_comparison(spark, expected):
    def get_min_doc_id(group):
        return min(
            (
                doc_id
                for doc_id, simhash, _ in expected
                if simhash in group and doc_id is not None
            ),
            default=None,
        )

    actual_rows = near_duplicate_groups(documents(spark, ROWS)).collect()
    expected_rows = [
        (doc_id, simhash, get_min_doc_id(group)) for doc_id, simhash, group in expected
    ]
    assert to_multiset(
        (doc_id, simhash % 2**64, group_id) for doc_id, simhash, group_id in actual_rows
    ) == to_multiset(expected_rows)


def test_deduplication_keeps_one_unmodified_row_per_group(spark, expected):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    group_by_simhash = {simhash: group for _, simhash, group in expected}
    assert deduplicated_df.dtypes == docs_df.dtypes and not to_multiset(
        rows
    ) - to_multiset(docs_df)
    assert sorted(
        min(group_by_simhash[fingerprint(row.text)]) for row in rows
    ) == sorted(map(min, set(group_by_simhash.values())))
    assert 0 in {row.doc_id for row in rows}


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
