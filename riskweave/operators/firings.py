"""Stateful rules where each firing determines when the next is allowed: cooldowns, schedules and repeat intervals.

Window functions cannot express these, because a row's outcome depends on earlier outcomes. Keys within the fold limit
are folded in one expression. Skewed keys are processed one time range at a time, and if a key still exceeds the limit
within a range, each next firing is found by a distributed min aggregation. No task collects more than the limit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from riskweave.operators.running import compute_range_boundaries
from riskweave.sources.storage import materialize, new_scratch_dir

# Session config: the maximum number of events per key that a single task may fold.
FOLD_LIMIT_CONF = "spark.riskweave.foldLimit"
_DEFAULT_FOLD_LIMIT = 500_000


@dataclass(frozen=True)
class FiringRule:
    """A rule whose state changes only when it fires.

    ``start`` is the initial state, which may read columns that are constant within a key. ``fires`` and ``advance``
    take the state and the event, a struct of the row's non-key columns.
    """

    start: Column
    fires: Callable[[Column, Column], Column]
    advance: Callable[[Column, Column], Column]


def throttle_rule(min_interval: Column, last_time: Column | None = None) -> FiringRule:
    """Build a rule that fires on the first event, then whenever ``t`` is at least ``min_interval`` after the last firing."""
    last_time = lit(None).cast("bigint") if last_time is None else last_time
    return FiringRule(
        start=struct(min_interval.alias("gap"), last_time.alias("last")),
        fires=lambda state, event: state["last"].isNull()
        | (event["t"] - state["last"] >= state["gap"]),
        advance=lambda state, event: state.withField("last", event["t"]),
    )


def compute_firings(
    events_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    rule: FiringRule,
) -> DataFrame:
    """Return the events on which the rule fires, with a 1-based ``firing_no`` per key and the resulting ``state``.

    ``order_cols`` must uniquely identify an event within its key and start with a numeric time. Keys may be null.
    """
    limit = int(
        events_df.sparkSession.conf.get(FOLD_LIMIT_CONF, str(_DEFAULT_FOLD_LIMIT))
    )
    payload_cols = [
        name for name in events_df.columns if name not in (*keys, *order_cols)
    ]
    packed_df = materialize(
        events_df.select(
            struct(*keys).alias("key"),
            struct(
                lit(0).cast("bigint").alias("firing_no"), rule.start.alias("state")
            ).alias("progress"),
            struct(*order_cols, *payload_cols).alias("event"),
            col(order_cols[0]).cast("double").alias("time"),
        )
    )
    n_skewed_rows = _find_skewed_keys(packed_df, limit).agg(F.sum("count")).first()[0]
    if n_skewed_rows is None:
        firings_df = _fold_events(packed_df, rule)
    else:
        skewed_keys_df = materialize(_find_skewed_keys(packed_df, limit))
        n_ranges = math.ceil(2 * n_skewed_rows / limit)
        firings_df = _fold_events(
            packed_df.join(skewed_keys_df, "key", "left_anti"), rule
        ).unionByName(
            _fold_skewed_keys(
                packed_df.join(skewed_keys_df, "key", "left_semi"),
                rule,
                limit,
                n_ranges,
            )
        )
    return firings_df.select("key.*", "event.*", "progress.*")


def _find_skewed_keys(packed_df: DataFrame, limit: int) -> DataFrame:
    return packed_df.groupBy("key").count().where(col("count") > limit)


def _fold_events(packed_df: DataFrame, rule: FiringRule) -> DataFrame:
    """Return each firing's ``key``, ``event`` and updated ``progress``, starting from the key's input ``progress``."""
    dtypes = dict(packed_df.dtypes)
    empty_firings = array().cast(
        f"array<struct<event: {dtypes['event']}, progress: {dtypes['progress']}>>"
    )

    def apply_event(acc: Column, event: Column) -> Column:
        firing_no = acc["progress"]["firing_no"]
        state = acc["progress"]["state"]
        progress = struct(
            (firing_no + 1).alias("firing_no"),
            rule.advance(state, event).alias("state"),
        ).alias("progress")
        firings = concat(acc["fired"], array(struct(event.alias("event"), progress)))
        return when(
            rule.fires(state, event), struct(progress, firings.alias("fired"))
        ).otherwise(acc)

    folded = aggregate(
        "events",
        struct("progress", empty_firings.alias("fired")),
        apply_event,
        lambda acc: acc["fired"],
    )
    grouped_df = packed_df.groupBy("key", "progress").agg(
        sort_array(collect_list("event")).alias("events")
    )
    return grouped_df.select("key", inline(folded))


def _fold_skewed_keys(
    packed_df: DataFrame, rule: FiringRule, limit: int, n_ranges: int
) -> DataFrame:
    """Apply ``_fold_events`` to skewed keys one time range at a time, carrying forward only each key's last firing."""
    # Materialize in time order so that each iteration reads only the files for its own range.
    events_df = materialize(
        packed_df.repartitionByRange("time").sortWithinPartitions("time")
    )
    last_firings_df = _fold_events(events_df.where(lit(False)), rule)
    scratch_dir = new_scratch_dir(packed_df.sparkSession)
    batch_ids = count()
    reader = packed_df.sparkSession.read.schema(last_firings_df.schema)
    for start, end in pairwise(
        [-math.inf, *compute_range_boundaries(events_df, "time", n_ranges), math.inf]
    ):
        range_df = events_df.where((col("time") >= start) & (col("time") < end))
        skewed_keys_df = materialize(_find_skewed_keys(range_df, limit))
        has_more = True
        while has_more:
            path = f"{scratch_dir}/{next(batch_ids)}"
            _fold_events(
                _next_candidates(range_df, last_firings_df, skewed_keys_df, rule), rule
            ).write.parquet(path)
            new_firings_df = reader.parquet(path)
            last_firing = F.max(struct("event", "progress")).alias("last")
            last_firings_df = materialize(
                last_firings_df.unionByName(new_firings_df)
                .groupBy("key")
                .agg(last_firing)
                .select("key", "last.*")
            )
            has_more = not new_firings_df.join(
                skewed_keys_df, "key", "left_semi"
            ).isEmpty()
    return reader.parquet(f"{scratch_dir}/*")


def _next_candidates(
    range_df: DataFrame,
    last_firings_df: DataFrame,
    skewed_keys_df: DataFrame,
    rule: FiringRule,
) -> DataFrame:
    """Return the events after each key's last firing, with current ``progress``. Skewed keys keep only the next to fire."""
    event, last_firing = col("event"), col("last")
    remaining_df = (
        range_df.join(
            last_firings_df.select("key", struct("event", "progress").alias("last")),
            "key",
            "left",
        )
        .where(last_firing.isNull() | (event > last_firing["event"]))
        .select(
            "key",
            coalesce(last_firing["progress"], "progress").alias("progress"),
            event,
        )
    )
    eligible_df = remaining_df.join(skewed_keys_df, "key", "left_semi").where(
        rule.fires(col("progress.state"), event)
    )
    next_firing_df = eligible_df.groupBy("key", "progress").agg(
        F.min(event).alias("event")
    )
    return remaining_df.join(skewed_keys_df, "key", "left_anti").unionByName(
        next_firing_df
    )
