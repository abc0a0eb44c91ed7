"""DataFrame operations for computing 64-bit SimHash fingerprints and bucketing them for Hamming distance search."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, posexplode

from riskweave.functions.wide import array_literal
from riskweave.llm.frames import store


def signed(bits: int) -> int:
    """Reinterpret an unsigned 64-bit value as a signed Spark long."""
    return bits - (bits >> 63 << 64)


class PackedBitCounter:
    """SQL builder that counts SimHash votes in parallel, using counters packed into the bit fields of a long.

    Lane ``k`` counts bits ``k``, ``k + width``, ... of the hashes, each in a field of ``width`` bits, so ``width``
    lanes cover a fingerprint and the vote count must stay below ``2 ** width``. Lanes are initialized to the minimum
    long value so that the highest field never overflows.
    """

    empty = f"{signed(1 << 63)}L"

    def __init__(self, width: int) -> None:
        self.width = width
        self.ones = f"{sum(1 << shift for shift in range(0, 64, width))}L"

    def vote(self, hash_sql: str, lane: int | str) -> str:
        """Return SQL for the increment that one hash contributes to a lane."""
        return f"(shiftrightunsigned({hash_sql}, {lane}) & {self.ones})"

    def majority(self, counts: str, lane: int | str, num_votes: int | str) -> str:
        """Return SQL for the lane's bits set in more than half of the votes, shifted to their fingerprint positions."""
        top_bit = self.width - 1
        biased_counts = f"(({counts} + ({(1 << top_bit) - 1}L - {num_votes} div 2) * {self.ones}) ^ {self.empty})"
        return f"shiftleft(shiftrightunsigned({biased_counts}, {top_bit}) & {self.ones}, {lane})"


def simhash_sql(hashes_col: str) -> str:
    """Return SQL for the SimHash of an array column of longs: the bits set in more than half of the hashes."""

    def build_fingerprint_sql(counter: PackedBitCounter) -> str:
        counts = f"aggregate({hashes_col}, {counter.empty}, (counts, hashed) -> counts + {counter.vote('hashed', 'lane')})"
        majority_bits = counter.majority(counts, "lane", f"size({hashes_col})")
        return f"aggregate(sequence(0, {counter.width - 1}), 0L, (bits, lane) -> bits | {majority_bits})"

    sql_8, sql_16, sql_32 = (
        build_fingerprint_sql(PackedBitCounter(width)) for width in (8, 16, 32)
    )
    return f"case when size({hashes_col}) < 256 then {sql_8} when size({hashes_col}) < 65536 then {sql_16} else {sql_32} end"


def even_block_masks(num_blocks: int) -> list[int]:
    """Return masks that split 64 bits into contiguous blocks of nearly equal width, least significant first."""
    return [
        (1 << (64 * (block + 1) // num_blocks)) - (1 << (64 * block // num_blocks))
        for block in range(num_blocks)
    ]


def pigeonhole_masks(
    radius: int, num_fingerprints: int, target_bucket_size: int = 64
) -> list[int]:
    """Return masks such that any two fingerprints within the Hamming radius are equal under at least one of them.

    With ``m`` blocks, at least ``m - radius`` are equal. More blocks produce more masks, but more selective ones, so
    ``m`` is the smallest value that leaves about ``target_bucket_size`` fingerprints per masked value. The guarantee
    holds for every ``m``.
    """
    num_blocks = radius + 1
    while (
        num_fingerprints >> (64 * (num_blocks - radius) // num_blocks)
        > target_bucket_size
    ):
        num_blocks += 1
    return [
        sum(block_masks)
        for block_masks in combinations(
            even_block_masks(num_blocks), num_blocks - radius
        )
    ]


def assign_bounded_buckets(
    fingerprints: DataFrame, masks: Sequence[int], radius: int, limit: int
) -> DataFrame:
    """Assign distinct ``fingerprint`` values to buckets of at most ``limit`` rows without losing near-duplicate pairs.

    Two fingerprints that are within the radius and equal under ``masks[i]`` share a ``bucket`` whose ``mask_no`` is
    ``i``. An oversized bucket is replaced by ``radius + 1`` sets of sub-buckets, each extending the mask with a
    disjoint subset of the unmasked bits; a pair within the radius is equal on at least one of those subsets. This
    repeats until no bucket exceeds the limit.
    """
    if limit < 2**radius:
        raise ValueError(
            f"Buckets must hold {2**radius} fingerprints at least for a radius of {radius}"
        )
    exploded_masks = posexplode(array_literal(map(signed, masks), "bigint")).alias(
        "mask_no", "mask"
    )
    entries = fingerprints.select("fingerprint", exploded_masks).withColumn(
        "bucket", col("mask_no")
    )
    unmasked_bits = "filter(sequence(0, 63), bit -> getbit(mask, bit) = 0)"
    bit_subset = f"filter({unmasked_bits}, (bit, place) -> place % {radius + 1} = part)"
    extended_mask = (
        f"aggregate({bit_subset}, mask, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    refined_masks = expr(
        f"transform(sequence(0, {radius}), part -> {extended_mask})"
    ).alias("finer")
    finalized = []
    while True:
        entries = entries.withColumn(
            "bucket", expr("xxhash64(bucket, mask, fingerprint & mask)")
        )
        oversized = store(
            entries.groupBy("bucket", "mask")
            .count()
            .where(col("count") > limit)
            .select("bucket", refined_masks)
        )
        if not oversized.count():
            return reduce(DataFrame.unionByName, finalized, entries).select(
                "bucket", "mask_no", "fingerprint"
            )
        finalized.append(entries.join(oversized, "bucket", "left_anti"))
        entries = store(
            entries.join(oversized, "bucket")
            .withColumn("mask", explode("finer"))
            .drop("finer")
        )
