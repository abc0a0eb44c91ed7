"""Unit tests for column expressions using hand-picked values."""

import math

import pytest
from pyspark.sql.functions import col, lit

from riskweave.functions.clock import (
    HOUR,
    ceil_to_interval,
    floor_to_interval,
    from_micros,
    to_micros,
)
from riskweave.functions.confusion import (
    business_impact,
    confusion_counts,
    false_positive_rate,
    quality,
)
from riskweave.functions.features import amount_features
from riskweave.functions.labels import confidence, psi_band, severity_band
from riskweave.functions.numbers import (
    bin_index,
    format_fixed_decimal,
    parse_decimal,
    parse_integer,
    format_plain_decimal,
)
from riskweave.sources.tables import records_to_df
from tests.odd_tables import at


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type="double", name="x"):
        df = records_to_df(
            spark, [{name: value} for value in values], f"{name} {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_cents_are_truncated_and_never_negative(apply):
    cents = apply(
        amount_features()["amt_cents"],
        [19.99, -0.25, 5.0, math.inf, None],
        name="transaction_amt",
    )
    assert cents == [98, 75, 0, None, None]


def test_format_plain_decimal_avoids_scientific_notation(apply):
    strings = [
        "312.0",
        "0.0005",
        "-0.000012",
        "12345678.0",
        "100000000000000000000.0",
        "12345678.25",
    ]
    assert apply(format_plain_decimal(col("x")), map(float, strings)) == strings


def test_format_fixed_decimal_matches_printf_rounding(apply):
    values = [0.90625, 0.71, 1234.5, 0.00005, -0.25]
    assert apply(format_fixed_decimal(col("x"), 4), values) == [
        f"{value:.4f}" for value in values
    ]


def test_numeric_parsing_requires_full_string_match(apply):
    strings = [
        "7",
        "-7.5",
        ".5",
        "6.1e-1",
        " 7",
        "7\n",
        "1d",
        "NaN",
        "65%",
        "9223372036854775808",
    ]
    assert apply(parse_decimal(col("x")), strings, "string") == [
        7,
        -7.5,
        0.5,
        0.61,
        *[None] * 5,
        2.0**63,
    ]
    assert apply(parse_integer(col("x")), strings, "string") == [7, *[None] * 9]


def test_bin_lower_bound_is_inclusive(apply):
    low, width = 0.1, 0.07
    values = [low + i * width for i in range(11)]
    assert apply(bin_index(col("x"), lit(low), lit(width), 10), [-5.0, *values]) == [
        0,
        *range(10),
        9,
    ]


def test_band_boundaries(apply):
    assert apply(severity_band(col("x"), 70, 90), [69.9, 70.0, 90.0, None]) == [
        "green",
        "yellow",
        "red",
        None,
    ]
    assert apply(confidence(col("x"), 0.5), [0.9, 0.7, 0.55, 0.1]) == [
        "HIGH",
        "MEDIUM",
        "LOW",
        "HIGH",
    ]
    bands = apply(psi_band(col("x")), [0.09, 0.1, 0.2, 0.5, 0.51, None])
    assert bands == ["stable", "monitor", "monitor", "significant", "severe", None]


def test_timestamp_arithmetic_ignores_session_time_zone(apply):
    times = [at(0), at(0.000001), at(3599.999999)]
    micros = to_micros("x")
    assert apply(from_micros(micros), times, "timestamp_ntz") == times
    assert (
        apply(from_micros(floor_to_interval(micros, HOUR)), times, "timestamp_ntz")
        == [at(0)] * 3
    )
    assert apply(
        from_micros(ceil_to_interval(micros, HOUR)), times, "timestamp_ntz"
    ) == [at(0), at(3600), at(3600)]


def test_business_impact_from_predictions(spark):
    predictions = [
        {"is_fraud": int(y), "x": int(p)} for y, p in zip("10101100", "10001110")
    ]
    counts_df = records_to_df(spark, predictions, "is_fraud int, x int").agg(
        *confusion_counts(col("x") == 1)
    )
    assert counts_df.withColumns(business_impact()).first() == (
        3,
        1,
        3,
        1,
        500,
        10,
        510,
        2000,
        1500,
        1490,
    )


@pytest.mark.parametrize(
    ("counts", "f1", "cost"),
    [
        ((157, 7, 4325, 11), 0.94578, 5570),
        ((154, 7, 4325, 14), 0.93617, 7070),
        ((151, 4, 4328, 17), 0.93498, 8540),
        ((155, 7, 4325, 13), 0.93939, 6570),
        ((156, 6, 4326, 12), 0.94545, 6060),
        ((0, 0, 0, 0), 0.0, 0),
    ],
)
def test_metrics_and_cost_for_known_confusion_matrices(spark, counts, f1, cost):
    matrix_df = records_to_df(
        spark,
        [dict(zip(("tp", "fp", "tn", "fn"), counts))],
        "tp int, fp int, tn int, fn int",
    )
    row = matrix_df.withColumns(
        {**quality(), **business_impact(), "fpr": false_positive_rate()}
    ).first()
    assert (row.f1, row.total_cost) == (pytest.approx(f1, abs=1e-5), cost)
    assert row.fpr == pytest.approx(counts[1] / (counts[1] + counts[2] + 1e-8))
