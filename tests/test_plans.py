"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql.functions import expr, sqrt

from riskweave.operators.features import with_card_profile
from riskweave.plans.preparation.features import (
    email_domain_features,
    family_row_stats,
    time_amount_features,
)
from riskweave.plans.telemetry.dashboards import counter_rates
from riskweave.session import temporary_settings


@pytest.fixture
def executed_plan(spark, capsys):
    def run_and_explain(df):
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


@pytest.mark.parametrize(
    "job", [time_amount_features, family_row_stats, email_domain_features]
)
def test_row_level_features_avoid_shuffles_and_python_udfs(
    spark, odd_dir, executed_plan, job
):
    assert not re.search("Exchange|Python|card1", executed_plan(job(spark, odd_dir)))


def test_counter_rates_scans_samples_once(spark, odd_dir, executed_plan):
    assert executed_plan(counter_rates(spark, odd_dir)).count("FileScan") == 1


def test_card_profile_uses_skew_join_when_too_large_to_broadcast(spark, executed_plan):
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        expr("if(id % 3 = 0, 7, id)").alias("card1"),
        sqrt("id").alias("transaction_amt"),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with temporary_settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(with_card_profile(skewed_df))
