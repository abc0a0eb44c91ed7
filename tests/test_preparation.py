"""Tests for fitted preprocessing: thresholds, persistence, and fitting on training rows only."""

import json

import pytest
from pyspark.sql.functions import lit

from riskweave.operators.encoding import TargetEncoder, count_categories
from riskweave.operators.imputation import Imputer
from riskweave.operators.preparation import Preparation
from riskweave.sources.tables import records_to_df


@pytest.fixture(scope="module")
def transactions(spark):
    return spark.range(200).selectExpr(
        "id as transaction_id",
        "int(id % 10 = 0) as is_fraud",
        "id * 1000 as transaction_dt",
        "if(id % 4 = 0, null, id / 8) as transaction_amt",
        "concat('shop ', id % 60) as shop",
        "if(id < 150, if(id % 3 = 0, 'b', 'a'), 'new') as kind",
    )


def test_imputer_null_rate_thresholds_and_tie_breaking(spark):
    train_df = spark.range(1000).selectExpr(
        *[
            f"if(id < {n_nulls}, null, double(id)) as n{n_nulls}"
            for n_nulls in (0, 50, 51, 900, 901)
        ],
        "if(id < 2, double('inf'), double(id)) as infinite",
        "if(id < 2, null, if(id % 2 = 0, 'a', 'B')) as tied",
        "'x' as whole",
    )
    imputer = Imputer.fit(train_df, train_df.columns)
    assert [
        (fill.treatment, fill.fill_number, fill.fill_text) for fill in imputer.fills
    ] == [
        ("keep", 0.0, None),
        ("keep", 524.5, None),
        ("flag", 525.0, None),
        ("flag", 949.5, None),
        ("drop", None, None),
        ("keep", 500.5, None),
        ("keep", None, "B"),
        ("keep", None, "MISSING"),
    ]
    assert Imputer.from_table(imputer.to_table(spark)) == imputer


def test_loaded_preparation_handles_unseen_categories_and_missing_or_extra_columns(
    spark, transactions, tmp_path
):
    Preparation.fit(transactions.where("transaction_id < 120")).save(str(tmp_path))
    loaded = Preparation.load(spark, str(tmp_path))
    records = [
        {"transaction_id": 1, "shop": "shop 0", "kind": "b"},
        {"transaction_id": 2, "shop": "?", "kind": "new"},
    ]
    features_df = loaded.transform(
        records_to_df(
            spark, records, "transaction_id bigint, shop string, kind string, extra int"
        )
    )
    assert features_df.columns == ["transaction_id", *loaded.features]
    seen, unseen = sorted(features_df.collect())
    assert (seen.shop, seen.kind, seen.transaction_amt) == (
        pytest.approx((2 + 10 * 0.1) / 12),
        1,
        0.0,
    )
    assert (unseen.shop, unseen.kind) == (pytest.approx(0.1), -1)


def test_sigmoid_smoothing_weights_category_and_prior_equally_at_midpoint(transactions):
    counts_df = count_categories(transactions, ["kind"], in_train=lit(True))
    rates_df = TargetEncoder.fit(counts_df, ["kind"], prior=0.5, midpoint=50).rates
    assert rates_df.where("category = 'new'").first().encoded == pytest.approx(
        (0.1 + 0.5) / 2
    )
