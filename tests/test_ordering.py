"""Tests that check ranks, running totals, timelines and splits against plain Python implementations."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, struct, when

from riskweave.operators.ranks import first_per_key, first_n_conditions, with_row_index
from riskweave.operators.running import with_running_totals
from riskweave.operators.splits import sample_exact_size, with_stratified_split
from riskweave.operators.timeline import Timeline, TrailingSum
from riskweave.plans.preparation.splitting import seeded_sample, stratified_split
from riskweave.session import temporary_settings
from riskweave.sources.tables import read_transactions, records_to_df, table_path
from tests.comparison import assert_same_rows

TIME_GENERATORS = {
    "spread": lambda rng: rng.randrange(10**7),
    "all tied": lambda _: 5,
    "extremes": lambda rng: rng.choice(
        [-(2**63), 2**63 - 1, 0, 0, 0, rng.randrange(9)]
    ),
}


@pytest.mark.parametrize("shape", TIME_GENERATORS)
def test_first_n_conditions_select_exactly_n_rows_in_sort_order(spark, shape):
    rng = Random(shape)
    keys = sorted(
        (TIME_GENERATORS[shape](rng), rng.randrange(-(2**63), 2**63))
        for _ in range(12000)
    )
    df = records_to_df(
        spark, [{"t": t, "id": key} for t, key in keys], "t bigint, id bigint"
    ).repartition(3)
    sizes = [0, 1, 4999, 8400, 12000]
    conditions = first_n_conditions(df, ["t", "id"], lambda _: sizes)
    counts = df.agg(*[count_if(condition) for condition in conditions]).first()
    last_keys = df.agg(
        *[F.max(when(condition, struct("t", "id"))) for condition in conditions[1:]]
    ).first()
    assert list(counts) == sizes
    assert list(last_keys) == [keys[size - 1] for size in sizes[1:]]


def test_first_n_conditions_on_empty_input(spark):
    (condition,) = first_n_conditions(spark.range(0), ["id"], lambda n: [n // 2])
    assert spark.range(3).where(condition).isEmpty()


def test_row_index_follows_code_point_order_across_range_partitions(spark):
    words = sorted({*map(str, range(500)), "Z", "a", "é", "ｚ", "💳"})
    df = records_to_df(
        spark,
        [{"key": key, "word": word} for key in (1, 2) for word in words],
        "key int, word string",
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_rows = with_row_index(
            df.repartition(3), ["key"], ["word"], "place"
        ).collect()
    assert sorted(indexed_rows) == [
        (key, word, index) for key in (1, 2) for index, word in enumerate(words)
    ]


def test_first_per_key_returns_top_n_for_skewed_key(spark):
    df = spark.range(1000).withColumn("key", col("id") >= 3)
    top_n_df = first_per_key(df, ["key"], [desc("id")], 5, "id")
    assert sorted(row.id for row in top_n_df.collect()) == [
        0,
        1,
        2,
        995,
        996,
        997,
        998,
        999,
    ]


@pytest.mark.parametrize("cuts", [None, [], [-3.0, 2.0, 2.5, 99.0]])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_are_independent_of_range_boundaries(spark, cuts, descending):
    records = [
        {"key": value % 3, "value": value / 2, "n": abs(value)}
        for value in range(-30, 30)
    ]
    df = records_to_df(spark, records, "key int, value double, n bigint")
    result = with_running_totals(
        df, ["key"], "value", ["n"], descending, cuts
    ).collect()
    sign = 1 - 2 * descending
    assert len(result) == len(records)
    for row in result:
        group = [record for record in records if record["key"] == row.key]
        assert row.running_n == sum(
            record["n"]
            for record in group
            if sign * record["value"] <= sign * row.value
        )
        assert row.total_n == sum(record["n"] for record in group)


@pytest.fixture(scope="module")
def history():
    rng = Random(3)
    times = sorted(rng.sample([*range(-60, 60), *range(400, 460)], 110))
    return [
        {"key": 1, "t": t, "x": rng.choice([None, t]), "met": t % 97 > 3} for t in times
    ]


@pytest.mark.parametrize("slice_length", [7, 20, 10**6])
def test_timeline_windows_span_slices_and_gaps(spark, history, slice_length):
    df = records_to_df(spark, history, "key int, t bigint, x bigint, met boolean")
    overlapping, disjoint = (
        Timeline(["key"], slice_length=slice_length, overlap=overlap)
        for overlap in (7, 0)
    )
    sliced_df = overlapping.with_previous(overlapping.slice(df), before=col("x"))
    sums_df = overlapping.merge(
        overlapping.with_trailing_sums(
            sliced_df, {"recent": TrailingSum("before", 5, offset=2)}
        )
    )
    result_df = disjoint.merge(
        disjoint.with_run_start(disjoint.slice(sums_df), "since", "met")
    )

    expected, previous, run_start = [], None, None
    for row in history:
        run_start = (
            None if not row["met"] else row["t"] if run_start is None else run_start
        )
        trailing_sum = sum(
            value or 0 for t, value, *_ in expected if row["t"] - 7 < t <= row["t"] - 2
        )
        expected.append((row["t"], previous, trailing_sum, run_start))
        previous = previous if row["x"] is None else row["x"]
    assert (
        sorted(result_df.select("t", "before", "recent", "since").collect()) == expected
    )


def test_long_sums_span_many_slices_and_are_exactly_zero_for_empty_windows(
    spark, history
):
    df = records_to_df(spark, history, "key int, t bigint, x bigint").withColumn(
        "x", col("x") / 7
    )
    sums_df = Timeline(["key"], slice_length=10).with_long_sums(
        df, {"sum": TrailingSum("x", 30, offset=350)}
    )
    assert sums_df.columns == ["key", "t", "x", "sum"] and sums_df.count() == len(
        history
    )
    for row in sums_df.collect():
        window_values = [
            record["x"] / 7
            for record in history
            if record["x"] and -380 < record["t"] - row.t <= -350
        ]
        assert row.sum == (pytest.approx(sum(window_values)) if window_values else 0)


def test_trailing_sums_keep_precision_up_to_1e22_and_for_small_values_after_any_outlier(
    spark,
):
    amounts = [1e21, 19.99, 1e18, 1e7 + 0.25, 1e300, 0.01, 0.02]
    df = records_to_df(
        spark,
        [{"key": 1, "t": t, "x": x} for t, x in enumerate(amounts)],
        "key int, t bigint, x double",
    )
    timeline = Timeline(["key"], overlap=1)
    sums_df = timeline.merge(
        timeline.with_trailing_sums(timeline.slice(df), {"sum": TrailingSum("x", 1)})
    )
    assert [row.sum for row in sums_df.orderBy("t").collect()] == pytest.approx(
        amounts, abs=1e-9, rel=1e-12
    )


def test_timeline_rejects_window_longer_than_overlap(spark):
    with pytest.raises(ValueError, match="further back"):
        Timeline(["id"], "id", overlap=5).with_trailing_sums(
            spark.range(1), {"sum": TrailingSum("id", 6)}
        )


def test_stratified_split_is_exact_uniform_and_deterministic(spark, sample_dir):
    split_df = stratified_split(spark, sample_dir)
    rows = sorted(split_df.collect())
    for label, n in Counter(row.is_fraud for row in rows).items():
        sizes = Counter(row.split for row in rows if row.is_fraud == label)
        assert sizes == {
            "train": int(n * 0.70),
            "val": int(n * 0.85) - int(n * 0.70),
            "test": n - int(n * 0.85),
        }
    for quartile in range(4):
        quartile_rows = rows[
            quartile * len(rows) // 4 : (quartile + 1) * len(rows) // 4
        ]
        assert sum(row.split == "test" for row in quartile_rows) / len(
            quartile_rows
        ) == pytest.approx(0.15, abs=0.03)
    repartitioned_df = (
        read_transactions(spark, sample_dir)
        .select("transaction_id", "is_fraud")
        .repartition(7)
    )
    assert_same_rows(with_stratified_split(repartitioned_df), split_df)


def test_sample_is_exact_uniform_and_deterministic(spark, sample_dir, odd_dir):
    sample_df = seeded_sample(spark, sample_dir)
    sampled = sample_df.toArrow()
    keys = pq.read_table(table_path(sample_dir, "card_transactions"))["transaction_id"]
    assert sorted(sampled["sample_no"].to_pylist()) == list(range(1, 2001))
    percent_ranks = {
        key: rank / len(keys) for rank, key in enumerate(sorted(keys.to_pylist()))
    }
    quartile_counts = Counter(
        int(4 * percent_ranks[key])
        for key in set(sampled["transaction_id"].to_pylist())
    )
    assert quartile_counts.total() == 2000 and all(
        430 < count < 570 for count in quartile_counts.values()
    )
    repartitioned_df = read_transactions(spark, sample_dir).repartition(7)
    assert_same_rows(
        sample_exact_size(repartitioned_df, 2000).select(*sample_df.columns), sample_df
    )
    assert seeded_sample(spark, odd_dir).count() == 600
