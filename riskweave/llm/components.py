"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020), using DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from riskweave.llm.frames import store

_EDGES_PER_TASK = 250_000


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each non-isolated node in an edge list with long columns ``a`` and ``b``.

    In each round, every node picks the lowest-hash node among itself and its neighbours as its representative, and
    nodes with the same representative are merged. The graph shrinks by a constant factor on average, regardless of
    topology, and never gains edges. High-degree nodes are aggregated map-side, and every round is materialised. Each
    component's ID is one of its node IDs.
    """
    edges_df = store(_canonicalize_edges(input_edges_df))
    round_mappings = []
    while n_edges := edges_df.count():
        n_partitions = n_edges // _EDGES_PER_TASK + 1
        seed = lit(len(round_mappings))
        min_endpoint = when(
            xxhash64(seed, "a") < xxhash64(seed, "b"), col("a")
        ).otherwise(col("b"))
        candidates_df = edges_df.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
        )
        representative = min_by("offer", xxhash64(seed, "offer")).alias("component")
        mapping_df = store(
            candidates_df.groupBy("node").agg(representative).coalesce(n_partitions)
        )
        relabelled_df = edges_df.join(mapping_df.toDF("a", "new_a"), "a").join(
            mapping_df.toDF("b", "new_b"), "b"
        )
        edges_df = store(
            _canonicalize_edges(
                relabelled_df.select("new_a", "new_b").toDF("a", "b")
            ).coalesce(n_partitions)
        )
        round_mappings.append(mapping_df)
    labels_df = (
        round_mappings.pop() if round_mappings else edges_df.toDF("node", "component")
    )
    for mapping_df in reversed(round_mappings):
        labels_df = relabel_components(mapping_df, labels_df)
    return store(labels_df) if round_mappings else labels_df


def relabel_components(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Remap ``component`` using the node-to-component mapping in ``labels_df``, leaving unmatched rows unchanged."""
    joined_df = df.join(labels_df.toDF("component", "merged"), "component", "left")
    return joined_df.withColumn("component", coalesce("merged", "component")).select(
        *df.columns
    )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
