"""Tests for feature arrays on wide tables: correct values and generated code within the JIT size limit."""

import math
import re

import pytest
from riskweave.operators.boosting import feature_array
from riskweave.session import temporary_settings
from riskweave.sources.storage import materialize
from riskweave.sources.tables import records_to_df

FEATURES = [f"x{index}" for index in range(90)]
# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def wide_rows(spark):
    feature_exprs = [
        f"double(nullif(id, {index})) as {name}" for index, name in enumerate(FEATURES)
    ]
    return materialize(
        spark.range(100).selectExpr(
            "id as transaction_id", "int(id < 3) as is_fraud", *feature_exprs
        )
    )


@pytest.fixture
def longest_method(spark, capsys):
    def get_max_method_size(df):
        df.explain("codegen")
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )

    with temporary_settings(spark, {"spark.sql.codegen.hugeMethodLimit": "65535"}):
        yield get_max_method_size


def test_wide_feature_array_codegen_stays_within_jit_limit(wide_rows, longest_method):
    assert (
        longest_method(wide_rows.select(feature_array(wide_rows, FEATURES)))
        < MAX_JIT_METHOD_BYTES
    )


def test_feature_array_replaces_missing_and_non_finite_values_with_zero(spark):
    records = [
        {"a": a, "b": b}
        for a, b in [
            (None, 1),
            (math.nan, None),
            (math.inf, 3),
            (-math.inf, 4),
            (-1e308, 5),
        ]
    ]
    df = records_to_df(spark, records, "a double, b int")
    actual = [
        row[0] for row in df.select(feature_array(df, ["b", "absent", "a"])).collect()
    ]
    assert actual == [[1, 0, 0], [0, 0, 0], [3, 0, 0], [4, 0, 0], [5, 0, -1e308]]
    assert df.select(feature_array(df, [])).first()[0] == []
