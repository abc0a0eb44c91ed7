"""Tests for SimHash, bucketing and connected components against plain Python reference implementations."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import expr

from riskweave.llm.components import connected_components
from riskweave.llm.hamming import (
    assign_bounded_buckets,
    pigeonhole_masks,
    signed,
    simhash_sql,
)
from riskweave.sources.tables import records_to_df
from tests.llm.corpus import hamming_distance, groups_of, majority


def test_simhash_is_correct_at_lane_overflow_boundaries(spark):
    rng = random.Random(1)
    random_hashes = [
        [signed(rng.getrandbits(64)) for _ in range(size)]
        for size in (0, 1, 2, 127, 128, 255, 256, 700)
    ]
    constant_hashes = [
        [value] * size for value in (-1, 0) for size in (255, 256, 65_535, 65_536)
    ]
    df = records_to_df(
        spark,
        [{"hashes": hashes} for hashes in random_hashes + constant_hashes],
        "hashes array<long>",
    )
    actual = [row[0] for row in df.select(expr(simhash_sql("hashes"))).collect()]
    assert actual == [signed(majority(hashes)) for hashes in random_hashes] + [
        hashes[0] for hashes in constant_hashes
    ]


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**12])
def test_pigeonhole_masks_tolerate_three_bit_flips_at_every_scale(fingerprints):
    masks = pigeonhole_masks(3, fingerprints)
    flips = (sum(1 << bit for bit in bits) for bits in combinations(range(0, 64, 2), 3))
    assert all(any(not mask & flipped for mask in masks) for flipped in flips)
    assert fingerprints >> min(mask.bit_count() for mask in masks) <= 64


def test_splits_oversized_buckets_without_losing_near_pairs(spark):
    rng = random.Random(2)
    fingerprints = {
        signed(sum({1 << rng.randrange(64) for _ in range(3)})) for _ in range(200)
    }
    df = records_to_df(
        spark, [{"fingerprint": value} for value in fingerprints], "fingerprint long"
    )
    buckets = defaultdict(list)
    for row in assign_bounded_buckets(
        df, pigeonhole_masks(2, 0), radius=2, limit=16
    ).collect():
        buckets[row.bucket].append(row.fingerprint)
    candidate_pairs = {
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    }
    near_pairs = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= 2
    }
    assert max(map(len, buckets.values())) <= 16
    assert len(near_pairs) > 50 and near_pairs <= candidate_pairs


def test_connected_components_handles_path_star_duplicate_edge_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(-1, n) for n in range(100, 400)]
        + [(500, 501), (501, 500), (600, 600)]
    )
    components = defaultdict(set)
    for node, component_id in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        components[component_id].add(node)
    connected_nodes = {node for edge in edges[:-1] for node in edge}
    assert set(map(frozenset, components.values())) == set(
        groups_of(connected_nodes, edges[:-1]).values()
    )
    assert all(component_id in members for component_id, members in components.items())
