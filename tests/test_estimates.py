"""Test that single-pass approximations stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from riskweave.plans.preparation.encoding import approx_column_cardinality
from riskweave.plans.preparation.filling import approx_fill_medians
from riskweave.sources.tables import table_path


@pytest.fixture
def merged(data_dir):
    transactions_pdf, identity_pdf = (
        pd.read_parquet(table_path(data_dir, t))
        for t in ("card_transactions", "txn_identity")
    )
    joined_pdf = transactions_pdf.merge(
        identity_pdf, how="left", on="transaction_id"
    ).replace([np.inf, -np.inf], np.nan)
    return joined_pdf.sort_values(["transaction_dt", "transaction_id"])


def assert_bounds_contain_exact(estimates_df, exact_df, join_keys):
    rows = estimates_df.join(exact_df, [*join_keys, "n_fraud"]).collect()
    assert len(rows) == exact_df.count()
    for row in rows:
        assert row.n_fraud + row.n_non_fraud == row.n_rows
        if row.auc_roc is None:
            assert (row.auc_estimate, row.auc_low, row.auc_high) == (None, None, None)
        else:
            assert 0 <= row.auc_low <= min(row.auc_roc, row.auc_estimate)
            assert (
                max(row.auc_roc, row.auc_estimate)
                <= row.auc_high
                <= min(1, row.auc_low + 0.002)
            )
            assert row.auc_estimate == pytest.approx(row.auc_roc, abs=0.001)


def test_approx_medians_are_training_values_within_rank_error(spark, data_dir, merged):
    train_pdf = (
        merged[: int(len(merged) * 0.70)]
        .select_dtypes("number")
        .drop(columns=["transaction_id", "is_fraud"])
    )
    rows = approx_fill_medians(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(train_pdf.columns)
    for column_name, n_values, estimate in rows:
        values = train_pdf[column_name].dropna().to_numpy()
        assert n_values == len(values)
        if not n_values:
            assert estimate is None
        else:
            assert estimate in values
            assert (
                max((values < estimate).sum(), (values > estimate).sum())
                <= 0.501 * n_values + 1
            )


def test_approx_cardinalities_are_within_tolerance_and_encodings_are_exact(
    spark, data_dir, merged
):
    train_pdf = merged[: int(len(merged) * 0.70)]
    rows = approx_column_cardinality(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(train_pdf.columns)
    for column_name, n_values, estimate, encoding in rows:
        n_distinct = train_pdf[column_name].nunique()
        assert n_values == train_pdf[column_name].count()
        assert abs(estimate - n_distinct) <= (
            max(0.05 * n_distinct, 2) if n_distinct else 0
        )
        assert encoding == (
            "none"
            if train_pdf[column_name].dtype != object
            else "label" if n_distinct <= 50 else "target"
        )
