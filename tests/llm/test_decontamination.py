"""Tests for window fingerprints, multi-index lookup and leak verification. The benchmark items are synthetic."""

import math
import random

import pytest

from riskweave.llm.decontamination import (
    ContaminationConfig,
    contamination_report,
    drop_contaminated,
    join_near_windows,
    window_fingerprints,
)
from riskweave.llm.hamming import signed
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    hamming_distance,
    documents,
    edited,
    majority,
    generate_text,
)

BENCHMARK_ITEMS = {
    size: generate_text(size, size, "south") for size in (5, 14, 27, 60, 150)
}


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def test_window_fingerprints_match_reference_simhash(spark):
    rng = random.Random(1)
    word_hashes = [signed(rng.getrandbits(64)) for _ in range(70)]
    result_df = window_fingerprints(
        spark.createDataFrame([(word_hashes,)], "hashes array<long>"),
        [4, 12, 64],
        stride=3,
    )
    assert to_multiset(result_df.drop("hashes")) == to_multiset(
        (start, width, signed(majority(word_hashes[start : start + width])))
        for width in (4, 12, 64)
        for start in range(0, 71 - width, 3)
    )


@pytest.mark.parametrize("radius", [3, 7])
def test_index_returns_exactly_the_fingerprints_within_radius(spark, radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(40)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for value in indexed
        for n in range(10)
    ]
    windows_df, items_df = (
        spark.createDataFrame(
            [(8, signed(value)) for value in values], "width int, fingerprint long"
        )
        for values in (probes, indexed)
    )
    actual = {
        (row.fingerprint, row.other)
        for row in join_near_windows(windows_df, items_df, radius).collect()
    }
    assert actual == {
        (signed(a), signed(b))
        for a in probes
        for b in indexed
        if hamming_distance(a, b) <= radius
    }


def test_detects_items_at_every_offset_across_multiple_passes(spark):
    injected = [(size, offset) for size in BENCHMARK_ITEMS for offset in range(5)]
    rows = list(
        enumerate(
            f"{generate_text(size, offset)} {BENCHMARK_ITEMS[size].upper()}, {generate_text(0, 9)}"
            for size, offset in injected
        )
    )
    items_df = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS.items(),
            (14, BENCHMARK_ITEMS[14]),
            (1, None),
            (2, ""),
            (3, "a b c"),
            (None, generate_text(77, 20)),
        ],
    )
    actual = contamination_report(
        documents(spark, rows + EDGE_CASE_ROWS),
        items_df,
        ContaminationConfig(max_windows=100),
    ).collect()
    expected = [
        (doc_id, True, 1.0, ((size, offset, size, 1.0),))
        for doc_id, (size, offset) in enumerate(injected)
    ]
    expected += [(doc_id, False, 0.0, ()) for doc_id, _ in EDGE_CASE_ROWS]
    assert to_multiset(
        (*row[:3], tuple(map(tuple, row.leaks))) for row in actual
    ) == to_multiset(expected)


def test_similarity_weights_shingles_by_idf(spark):
    shared_prefix = generate_text(1, 20, "south")
    answer = generate_text(2, 13, "south")
    items = [
        (item_id, f"{shared_prefix}\n{generate_text(10 + item_id, 24, 'south')}")
        for item_id in range(3)
    ]
    first_line = generate_text(6, 5, "south")
    last_line = generate_text(7, 4, "south")
    items.append(
        (3, "\n".join([first_line, generate_text(3, 40, "south"), answer, last_line]))
    )
    words = items[0][1].split()
    texts = {
        "one word short": " ".join(words[:-1]),
        "shared opening alone": shared_prefix,
        "reordered": " ".join(reversed(words)),
        "answer alone": answer,
        "inner lines removed": f"{first_line}\n{last_line}",
    }
    docs_df = documents(
        spark,
        enumerate(
            f"{generate_text(4, 7)} {text} {generate_text(5, 7)}"
            for text in texts.values()
        ),
    )
    report = sorted(contamination_report(docs_df, benchmark(spark, items)).collect())
    actual = {case: row.similarity for case, row in zip(texts, report)}
    shared_weight = 16 * math.log(1 + 4 / 3)
    unique_idf = math.log(1 + 4 / 1)
    assert actual == {
        "one word short": pytest.approx(
            (shared_weight + 23 * unique_idf) / (shared_weight + 24 * unique_idf)
        ),
        "shared opening alone": 0.0,
        "reordered": 0.0,
        "answer alone": 1.0,
        "inner lines removed": 1.0,
    }


def test_detects_most_items_with_one_changed_word(spark):
    items = [generate_text(seed, 40 + seed, "south") for seed in range(40)]
    docs_df = documents(
        spark,
        enumerate(
            f"{generate_text(n, n)} {edited(item, n)} {generate_text(n, 9)}"
            for n, item in enumerate(items)
        ),
    )
    contaminated = (
        contamination_report(docs_df, benchmark(spark, enumerate(items)))
        .where("contaminated")
        .collect()
    )
    assert len(contaminated) >= 38
    assert all(
        0.8 <= row.similarity < 1
        and [leak.item_id for leak in row.leaks] == [row.doc_id]
        for row in contaminated
    )


def test_drops_only_contaminated_documents(spark):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_ITEMS[27]),
            (1, generate_text(1, 27)),
            (None, f"x {BENCHMARK_ITEMS[60]}"),
            (None, None),
            (2, ""),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS.items()))
    assert clean_df.dtypes == docs_df.dtypes
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [(1, generate_text(1, 27)), (None, None), (2, "")]
    )


def test_handles_empty_inputs(spark):
    assert (
        contamination_report(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEMS[14])])
        ).collect()
        == []
    )
    assert contamination_report(
        documents(spark, [(1, BENCHMARK_ITEMS[14])]), benchmark(spark, [])
    ).first() == (1, False, 0, [])
