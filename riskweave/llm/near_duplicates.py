"""Near-duplicate document detection with SimHash, pruning candidates by the pigeonring principle (Qin and Xiao, 2018).

Split two fingerprints into a ring of ``m`` segments. If they differ in at most ``t`` bits, there is a starting segment
from which every chain of ``l`` consecutive segments differs in at most ``l * t / m`` bits. Chains with a budget below
one bit must match exactly and serve as shuffle keys. Longer chains prune a bucket's pairs before the full Hamming
distance check.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by, to_json

from riskweave.llm.arrays import map_texts
from riskweave.llm.components import connected_components, relabel_components
from riskweave.llm.frames import document_key, with_document_key, store, sanitized_text
from riskweave.llm.hamming import assign_bounded_buckets, even_block_masks

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a SimHash by bitwise strict majority over the XXH64 hashes of the word shingles, including repeats.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a shingle is treated as
    one shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


@dataclass(frozen=True)
class PigeonringFilter:
    """Pigeonring chain filter for fingerprints at most ``max_distance`` bits apart, split into ``segments``."""

    max_distance: int
    segments: int

    def chain_masks(self, length: int) -> list[int]:
        """Return the bitmask of the chain of this length for each starting segment."""
        ring = even_block_masks(self.segments) * 2
        return [sum(ring[start : start + length]) for start in range(self.segments)]

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of this length."""
        return length * self.max_distance // self.segments

    @property
    def key_length(self) -> int:
        """The length of the longest chain that must match exactly."""
        return max(
            length for length in range(self.segments + 1) if not self.budget(length)
        )

    def survivors(
        self, diff_bits: np.ndarray, start_segments: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pairs whose proper chains from their starting segment are all within budget."""
        candidates = np.arange(len(diff_bits))
        for length in range(self.key_length + 1, self.segments):
            masks = np.array(self.chain_masks(length), np.uint64)[
                start_segments[candidates]
            ]
            candidates = candidates[
                np.bitwise_count(diff_bits[candidates] & masks) <= self.budget(length)
            ]
        return candidates

    def link(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        """Return spanning edges between near-duplicate fingerprints, so there are fewer edges than fingerprints.

        ``entries`` must be sorted by bucket and contain only complete buckets.
        """
        buckets, start_segments, fingerprints = (
            column.to_numpy() for column in entries.columns
        )
        left = np.arange(len(buckets))
        pairs = [np.empty((2, 0), np.int64)]
        for offset in count(1):
            left = left[left + offset < len(buckets)]
            left = left[buckets[left] == buckets[left + offset]]
            if not len(left):
                return pa.record_batch(
                    _spanning_edges(np.hstack(pairs)), names=["a", "b"]
                )
            diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            candidates = self.survivors(diff_bits, start_segments[left])
            matches = left[
                candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]
            ]
            pairs.append(fingerprints[np.stack([matches, matches + offset])])

    def link_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield edges for a sorted partition, buffering each batch's last bucket since it may continue in the next."""
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            buckets = batch["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            yield self.link(batch[:last_bucket_start])
            pending = [batch[last_bucket_start:]]
        yield from map(self.link, pending)


def _spanning_edges(pairs: np.ndarray) -> list[np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    non_root = root != np.arange(len(nodes))
    return [nodes[non_root], nodes[root[non_root]]]


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 1024
) -> DataFrame:
    """Add a ``component`` column that transitively groups distinct ``fingerprint`` values within ``max_distance``.

    ``bucket_limit`` bounds the work per fingerprint and does not affect the clusters.
    """
    ring_filter = PigeonringFilter(max_distance, segments=2 * max_distance + 1)
    entries = assign_bounded_buckets(
        fingerprints,
        ring_filter.chain_masks(ring_filter.key_length),
        max_distance,
        bucket_limit,
    )
    sorted_entries = entries.repartition("bucket").sortWithinPartitions("bucket")
    edges = sorted_entries.mapInArrow(
        lambda batches: ring_filter.link_partition(batches), "a long, b long"
    )
    return relabel_components(
        fingerprints.withColumn("component", col("fingerprint")),
        connected_components(edges),
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                compute_simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return map_texts(
        docs.select(document_key(), sanitized_text()),
        lambda: fingerprint_batch,
        "fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest ID in its cluster.

    Exact duplicates share a fingerprint, which is searched only once. Null and empty texts have fingerprint zero and
    are clustered like any other text. Duplicate rows are preserved. ``component_id`` is null only if every ID in the
    cluster is null.
    """
    rows = store(
        _compute_fingerprints(docs, shingle_words).select(
            "document.doc_id", "fingerprint"
        )
    )
    distinct_fingerprints = store(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    clustered = cluster_fingerprints(distinct_fingerprints, max_distance)
    component_ids = store(
        clustered.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    assignments = store(
        clustered.join(component_ids, "component").select("fingerprint", "component_id")
    )
    return rows.join(assignments, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ID (nulls first) in each ``near_duplicate_groups`` cluster, with all its columns.

    Ties on ID are broken by a hash of the text, then by the remaining columns.
    """
    doc_counts = store(
        _compute_fingerprints(docs, shingle_words)
        .groupBy("document", "fingerprint")
        .count()
    )
    distinct_fingerprints = store(
        doc_counts.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    representatives = (
        cluster_fingerprints(distinct_fingerprints, max_distance)
        .groupBy("component")
        .agg(F.min("first").alias("document"))
    )
    # Most documents are unaffected. Join the texts only to the affected keys, avoiding a shuffle while that set is small.
    flagged = doc_counts.join(representatives, "document", "left").withColumn(
        "kept", isnotnull("component")
    )
    affected = store(flagged.where("not kept or count > 1").select("document", "kept"))
    rows = with_document_key(docs)
    duplicate_rows = rows.join(store(affected.where("kept")), "document", "left_semi")
    first_row = min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    deduped_rows = duplicate_rows.groupBy("document").agg(first_row)
    return (
        rows.join(affected, "document", "left_anti")
        .unionByName(deduped_rows)
        .select("row.*")
    )
