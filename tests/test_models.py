"""Tests for tree model training, persistence and scoring."""

import inspect
import json
import math
import threading
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit
from riskweave.operators.boosting import FraudModel, TrainingSet
from riskweave.session import estimate_cache_capacity
from tests.comparison import assert_same_rows

NUM_TREES = 8
MIN_AUC = 0.80
FEATURES = ["a", "b", "c", "constant"]


def assert_consistent(row, n_rows, n_fraud):
    assert (row.tp + row.fp + row.tn + row.fn, row.tp + row.fn) == (n_rows, n_fraud)
    assert n_rows == 1500 and row.auc_roc >= MIN_AUC


@pytest.fixture(scope="module")
def rows(spark):
    random_exprs = [
        f"pmod(xxhash64(id, '{name}'), 100) / 100 as {name}"
        for name in ("a", "b", "c", "noise")
    ]
    features_df = spark.range(3000).selectExpr(
        "id as transaction_id", *random_exprs, "1d as constant"
    )
    return features_df.withColumn(
        "is_fraud", expr("int(a * b + abs(c - 0.5) + noise / 2 > 1)")
    )


def fit_small_model(rows):
    return FraudModel.fit(
        TrainingSet(rows, FEATURES, rows.count()), FEATURES, fraud_weight=3.0, trees=3
    )


@pytest.fixture(scope="module")
def saved(spark, rows, tmp_path_factory):
    model = fit_small_model(rows)
    model_dir = str(tmp_path_factory.mktemp("model"))
    model.save(spark, model_dir)
    return model, model_dir


def test_early_stopping_triggers_only_when_validation_loss_plateaus(rows, saved):
    noise_df = rows.withColumn("is_fraud", expr("int(noise < 0.3)"))
    assert (
        FraudModel.fit(
            TrainingSet(noise_df, FEATURES, 3000), FEATURES, 1.0, trees=500
        ).trees.getNumTrees
        < 100
    )
    assert saved[0].trees.getNumTrees == 3
    assert (
        fit_small_model(
            rows.withColumn("is_fraud", expr("int(transaction_id = 1)"))
        ).trees.getNumTrees
        == 3
    )


def test_loaded_and_retrained_models_match_original_scores(spark, rows, saved):
    model, model_dir = saved
    assert_same_rows(FraudModel.load(spark, model_dir).score(rows), model.score(rows))
    assert_same_rows(
        fit_small_model(rows.repartition(5)).score(rows), model.score(rows)
    )


def test_missing_and_non_finite_features_are_treated_as_zero(rows, saved):
    variants = [
        rows.withColumn("a", lit(0.0)),
        rows.drop("a"),
        rows.withColumn("a", lit(math.inf)),
    ]
    zero_df, missing_df, infinite_df = (
        saved[0].score(df).select("transaction_id", "score") for df in variants
    )
    assert_same_rows(missing_df, zero_df)
    assert_same_rows(infinite_df, zero_df)


def test_local_mode_cache_capacity_is_fraction_of_driver_heap(spark):
    assert (
        0.4
        < estimate_cache_capacity(spark)
        / spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
        <= 0.6
    )
