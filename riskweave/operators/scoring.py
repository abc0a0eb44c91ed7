"""Scorers for validated requests, shared by batch and streaming jobs. Each item is scored independently."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    lit,
    struct,
    xxhash64,
    zip_with,
)

from riskweave.functions.confusion import DEFAULT_THRESHOLD
from riskweave.functions.features import amount_features, time_features
from riskweave.functions.labels import confidence
from riskweave.functions.numbers import parse_decimal, total
from riskweave.functions.wide import array_literal
from riskweave.operators.boosting import FraudModel
from riskweave.operators.requests import accepted_items, get_item_field
from riskweave.sources.schemas import (
    AMOUNT_COLUMN,
    KEY_COLUMN,
    REQUEST_FIELDS,
    TIME_COLUMN,
    get_declared_type,
)
from riskweave.sources.storage import materialize
from riskweave.sources.tables import collect_bounded, read_feed

# Logistic model features computed by the service. Request fields with the same names are ignored.
DERIVED_FEATURES = ("intercept", "amt_log", "transaction_hour", "transaction_day")
PREDICTION_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, item_no int, transaction_id string, batch_size int, "
    "fraud_probability double, is_fraud boolean, confidence string, threshold double, model_version string"
)

_ITEM_METADATA_COLUMNS = (
    "request_id",
    "received_at",
    "item_no",
    KEY_COLUMN,
    "batch_size",
)
_MAX_WEIGHTS = 10_000


def read_weights(spark: SparkSession, path: str) -> dict[str, float]:
    """Read a logistic model's weights, keyed by feature name."""
    return dict(
        sorted(collect_bounded(read_feed(spark, path, "serving_weights"), _MAX_WEIGHTS))
    )


def _digest(content: object) -> str:
    return hashlib.sha256(repr(content).encode()).hexdigest()[:12]


class Scorer(ABC):
    """Base class for a model loaded once, with a decision threshold and a version that changes with the model."""

    def __init__(self, threshold: float, version: str):
        self.threshold = threshold
        self.version = version

    @abstractmethod
    def _probabilities(self, items_df: DataFrame) -> DataFrame:
        """Return each item's identifying columns and its ``score``."""

    def score(self, validated_df: DataFrame) -> DataFrame:
        """Return one prediction per item in the accepted requests."""
        score = col("score")
        return self._probabilities(
            accepted_items(validated_df).withColumn(KEY_COLUMN, col("item")[KEY_COLUMN])
        ).select(
            *_ITEM_METADATA_COLUMNS,
            F.round(score, 6).alias("fraud_probability"),
            (score >= self.threshold).alias("is_fraud"),
            confidence(score, self.threshold).alias("confidence"),
            lit(self.threshold).alias("threshold"),
            lit(self.version).alias("model_version"),
        )

    def log_entries(self, validated_df: DataFrame) -> DataFrame:
        """Return one row per accepted item in the prediction log schema, which all monitoring streams read.

        ``prediction_id`` hashes the request ID and item number, ``model_id`` is the numeric version, and latency is null.
        """
        items_df = accepted_items(validated_df).withColumn(
            KEY_COLUMN, col("item")[KEY_COLUMN]
        )
        item_keys = ["request_id", "item_no"]
        inputs_df = items_df.select(
            *item_keys,
            *[
                get_item_field(name, data_type)
                for name, data_type in REQUEST_FIELDS.items()
            ],
        )
        scored_df = (
            self._probabilities(items_df)
            .select(*item_keys, "received_at", "score")
            .join(inputs_df, item_keys)
        )
        return scored_df.select(
            xxhash64(*item_keys).alias("prediction_id"),
            lit(int(self.version, 16)).cast("bigint").alias("model_id"),
            col("received_at").alias("predicted_at"),
            col("received_at").alias("logged_at"),
            col("score").alias("prob"),
            lit(None).cast("double").alias("latency_seconds"),
            *REQUEST_FIELDS,
        )


class LogisticScorer(Scorer):
    """Logistic regression scorer. Log-odds are the weighted sum of features; missing or non-numeric ones count as 0."""

    def __init__(self, weights: dict[str, float], threshold: float | None = None):
        super().__init__(
            DEFAULT_THRESHOLD if threshold is None else threshold, _digest(weights)
        )
        self._weights = weights

    def _probabilities(self, items_df: DataFrame) -> DataFrame:
        item = col("item")
        features = {**time_features(), **amount_features(), "intercept": lit(1.0)}
        derived_terms = [
            self._weights.get(name, 0.0) * coalesce(features[name], lit(0.0))
            for name in DERIVED_FEATURES
        ]
        input_weights = {
            name: weight
            for name, weight in self._weights.items()
            if name not in DERIVED_FEATURES
        }
        input_terms = zip_with(
            array_literal(input_weights, "string"),
            array_literal(input_weights.values(), "double"),
            lambda name, weight: weight * coalesce(parse_decimal(item[name]), lit(0.0)),
        )
        log_odds = aggregate(
            input_terms, total(derived_terms), lambda acc, term: acc + term
        )
        typed_df = items_df.withColumns(
            {name: parse_decimal(item[name]) for name in (AMOUNT_COLUMN, TIME_COLUMN)}
        )
        return typed_df.withColumn("score", 1 / (1 + exp(-log_odds)))


class TreeScorer(Scorer):
    """Tree model scorer. Each item is scored as a transaction, with nulls for any fields the caller omitted."""

    def __init__(self, model: FraudModel, threshold: float | None = None):
        super().__init__(
            model.threshold if threshold is None else threshold,
            _digest(model.trees.toDebugString),
        )
        self._model = model

    def _probabilities(self, items_df: DataFrame) -> DataFrame:
        # The model pipeline only passes through the key column, so pack the item metadata into it as a struct.
        fields = [
            get_item_field(name, get_declared_type(name)) for name in self._model.inputs
        ]
        transactions_df = items_df.select(
            struct(*_ITEM_METADATA_COLUMNS).alias(KEY_COLUMN), *fields
        )
        return self._model.score(materialize(transactions_df)).select(
            f"{KEY_COLUMN}.*", "score"
        )


def load_scorer(
    spark: SparkSession, path: str, threshold: float | None = None
) -> Scorer:
    """Load a scorer from a saved tree model or a logistic weights table. ``threshold`` overrides the model's default."""
    if FraudModel.is_saved_in(spark, path):
        return TreeScorer(FraudModel.load(spark, path), threshold)
    return LogisticScorer(read_weights(spark, path), threshold)
