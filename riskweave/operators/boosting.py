"""Spark ML tree models: gradient-boosted trees for scoring and a random forest for feature ranking."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, pmod, when

from riskweave.functions.confusion import DEFAULT_THRESHOLD
from riskweave.functions.labels import confidence
from riskweave.functions.numbers import SEED, seeded_hash, zero_fill_array
from riskweave.functions.wide import typed_array
from riskweave.operators.engineering import Engineering
from riskweave.operators.preparation import Preparation
from riskweave.sources.schemas import KEY_COLUMN, LABEL_COLUMN
from riskweave.sources.storage import (
    reserve_output_path,
    exists,
    read_json,
    get_shared_dir,
    write_json,
)
from riskweave.sources.tables import collect_bounded

MAX_TREES = 500
FOREST_TREES = 200
# One in this many training rows is held out for validation. Boosting stops early when a tree reduces the validation
# loss by less than the relative tolerance below.
VALIDATION_MODULUS = 10
CONVERGENCE_TOLERANCE = 0.002

# Spark does not regularise leaves, so a minimum leaf size prevents overfitting to a single heavily weighted fraud row.
GBT_PARAMS = {
    "maxDepth": 6,
    "stepSize": 0.05,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "minInstancesPerNode": 50,
    "validationTol": CONVERGENCE_TOLERANCE,
    "seed": SEED,
}
FOREST_PARAMS = {"numTrees": FOREST_TREES, "maxDepth": 8, "seed": SEED}

# Every tree level is a Spark job, so small training sets run faster with few partitions.
_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 1_000_000
# During training, Spark ML caches an integer per row and feature, another per row and forest tree, and per-row state.
_CACHED_CELL_BYTES, _CACHED_STATE_BYTES = 4, 250
_MAX_NODES = 1_000_000
_STEP_CLASSES = {"preparation": Preparation, "engineering": Engineering}


def feature_array(df: DataFrame, features: Sequence[str]) -> Column:
    """Assemble ``features`` into an array in model order, filling missing, null and non-finite values with 0."""
    present = set(df.columns)
    return zero_fill_array(
        typed_array(
            [f"double(`{name}`)" if name in present else "0d" for name in features],
            "double",
        )
    )


class TrainingSet:
    """Labelled feature vectors, checkpointed once for reuse across models.

    Rows are partitioned and sorted by key alone, so the same rows and seed always produce the same model.
    """

    def __init__(self, train: DataFrame, features: Sequence[str], n_rows: int):
        spark = train.sparkSession
        # The checkpoint directory is needed below, and also by boosting to truncate its growing lineage.
        get_shared_dir(spark)
        n_partitions = min(
            math.ceil(n_rows / _MIN_TASK_ROWS), spark.sparkContext.defaultParallelism
        )
        key_cols = [
            name for name in (KEY_COLUMN, "synthetic_no") if name in train.columns
        ]
        is_validation = col(KEY_COLUMN).isNotNull() & (
            pmod(seeded_hash(SEED, KEY_COLUMN), lit(VALIDATION_MODULUS)) == 0
        )
        self.features = list(features)
        self._n_rows = n_rows
        self._rows = (
            train.where(col(LABEL_COLUMN).isin(0, 1))
            .select(
                *key_cols, LABEL_COLUMN, feature_array(train, features).alias("values")
            )
            .repartition(
                max(n_partitions, math.ceil(n_rows / _MAX_TASK_ROWS), 1), *key_cols
            )
            .sortWithinPartitions(*key_cols)
            .select(
                col(LABEL_COLUMN).alias("label"),
                array_to_vector("values").alias("vector"),
                is_validation.alias("watched"),
            )
            .checkpoint()
        )
        self.can_watch = self._rows.select("label", "watched").distinct().count() == 4

    def models_within(self, cache_bytes: int, with_forest: bool = False) -> int:
        """Estimate how many models can be trained concurrently within ``cache_bytes`` of cache; at least one."""
        model_bytes = self._n_rows * (
            _CACHED_CELL_BYTES * len(self.features) + _CACHED_STATE_BYTES
        )
        forest_bytes = (
            self._n_rows * _CACHED_CELL_BYTES * FOREST_TREES if with_forest else 0
        )
        return max((cache_bytes - forest_bytes) // max(model_bytes, 1), 1)

    def examples(self, features: Sequence[str], fraud_weight: float) -> DataFrame:
        """Return Spark ML training input with ``label``, ``weight`` and a vector of the selected ``features``.

        Validation rows are unweighted: a few heavily weighted fraud rows would make the validation loss noisy enough
        to stop boosting within a few trees.
        """
        is_train_fraud = (col("label") == 1) & ~(col("watched") & self.can_watch)
        weighted = self._rows.withColumn(
            "weight", when(is_train_fraud, fraud_weight).otherwise(1.0)
        )
        indices = [self.features.index(name) for name in features]
        return VectorSlicer(
            inputCol="vector", outputCol="features", indices=indices
        ).transform(weighted)


@dataclass(frozen=True)
class FraudModel:
    """A gradient-boosted tree model bundled with its features, decision threshold and preprocessing steps."""

    trees: GBTClassificationModel
    features: list[str]
    threshold: float = DEFAULT_THRESHOLD
    preparation: Preparation | None = None
    engineering: Engineering | None = None

    @classmethod
    def fit(
        cls,
        train: TrainingSet,
        features: Sequence[str],
        fraud_weight: float,
        trees: int,
    ) -> FraudModel:
        """Train on the selected ``features``, using ``fraud_weight`` as the class weight for fraud.

        Boosting runs for ``trees`` iterations unless the validation loss stops improving. If a class is too rare to
        appear in both the training and validation splits, all rows are used for training without early stopping.
        """
        validation_params = (
            {"validationIndicatorCol": "watched"} if train.can_watch else {}
        )
        classifier = GBTClassifier(
            maxIter=trees, weightCol="weight", **validation_params, **GBT_PARAMS
        )
        return cls(
            classifier.fit(train.examples(features, fraud_weight)), list(features)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the trees, preprocessing steps and metadata to ``model_dir``."""
        reserve_output_path(spark, f"{model_dir}/trees")
        self.trees.write().overwrite().save(f"{model_dir}/trees")
        steps = {
            name: step
            for name in _STEP_CLASSES
            if (step := getattr(self, name)) is not None
        }
        for name, step in steps.items():
            step.save(f"{model_dir}/{name}")
        metadata = {
            "features": self.features,
            "threshold": self.threshold,
            "steps": list(steps),
        }
        write_json(spark, f"{model_dir}/model.json", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, skip_steps: bool = False
    ) -> FraudModel:
        """Load a saved model. ``skip_steps`` omits its preprocessing steps, for input that is already transformed."""
        metadata = read_json(spark, f"{model_dir}/model.json")
        steps = (
            {}
            if skip_steps
            else {
                name: _STEP_CLASSES[name].load(spark, f"{model_dir}/{name}")
                for name in metadata["steps"]
            }
        )
        return cls(
            GBTClassificationModel.load(f"{model_dir}/trees"),
            metadata["features"],
            metadata["threshold"],
            **steps,
        )

    @staticmethod
    def is_saved_in(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a completely saved model."""
        return exists(spark, f"{model_dir}/model.json")

    @property
    def inputs(self) -> list[str]:
        """The input columns used for scoring."""
        return self.features if self.preparation is None else self.preparation.inputs

    def with_values(self, df: DataFrame) -> DataFrame:
        """Add ``values``, the model's feature array. A preparation step keeps only key, label, split and features."""
        feature_df = df if self.preparation is None else self.preparation.transform(df)
        feature_df = (
            feature_df
            if self.engineering is None
            else self.engineering.extend(feature_df, df)
        )
        return feature_df.withColumn("values", feature_array(feature_df, self.features))

    def score_values(self, df: DataFrame) -> DataFrame:
        """Replace ``values`` with ``score``, the predicted fraud probability."""
        scored = self.trees.transform(
            df.withColumn("features", array_to_vector("values"))
        )
        passthrough_cols = [name for name in df.columns if name != "values"]
        return scored.select(
            *passthrough_cols, vector_to_array("probability")[1].alias("score")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, ``flagged`` (score at or above the threshold) and the prediction's ``confidence``."""
        score = col("score")
        return self.score_values(self.with_values(df)).withColumns(
            {
                "flagged": score >= self.threshold,
                "confidence": confidence(score, self.threshold),
            }
        )


def load_tree_nodes(
    spark: SparkSession, model: FraudModel, trees_dir: str
) -> list[tuple[dict[int, Row], float]]:
    """Load each saved tree's nodes by ID, along with the factor that scales its predictions to log-odds."""
    nodes = defaultdict(dict)
    for tree_id, node in collect_bounded(
        spark.read.parquet(f"{trees_dir}/data"), _MAX_NODES
    ):
        nodes[tree_id][node.id] = node
    # Spark's margin is half the log-odds.
    return [
        (nodes[tree_id], 2 * weight)
        for tree_id, weight in enumerate(model.trees.treeWeights)
    ]


def compute_forest_importances(
    train: TrainingSet, fraud_weight: float
) -> dict[str, float]:
    """Fit a random forest and return its normalised impurity-based feature importances."""
    classifier = RandomForestClassifier(weightCol="weight", **FOREST_PARAMS)
    forest = classifier.fit(train.examples(train.features, fraud_weight))
    return dict(zip(train.features, forest.featureImportances.toArray().tolist()))


def select_top_features(importances: dict[str, float]) -> list[str]:
    """Return the features whose importance is at or above the median."""
    median = statistics.median(importances.values())
    return [name for name, importance in importances.items() if importance >= median]
