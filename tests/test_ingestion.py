"""Tests for raw file ingestion, schema inference and validation reports."""

import json
import logging

import pytest

from riskweave.cli import main
from riskweave.plans.ingestion.deliveries import load_csv_deliveries, receive_files
from riskweave.plans.ingestion.inference import infer_feed
from riskweave.session import temporary_settings
from riskweave.sources.sql import load_reference_sql
from riskweave.sources.storage import write_table
from riskweave.sources.tables import read_table, table_path


def test_schema_inference_widens_types_across_files(spark, tmp_path):
    (tmp_path / "north.csv").write_text(
        "id,size,ID,id,a.b\n1, 2 ,x,9,\n2,NaN, y ,9,\ntoo,short\n"
    )
    (tmp_path / "south.txt").write_text("size,id,ID\n1e3,9223372036854775807,007\n")
    (tmp_path / "empty.csv").write_text("only\n")
    for _ in range(2):
        columns_df = infer_feed(
            spark, str(tmp_path), f"{tmp_path}/out", "*.csv,south.txt"
        )
    assert sorted(
        columns_df.where("column_name = 'size'")
        .drop("delivery_id", "column_name")
        .collect()
    ) == [
        (1, 1, 0, 0, "double", "double"),
        (2, 1, 1, 0, "bigint", "double"),
    ]
    df = spark.read.parquet(f"{tmp_path}/out/table").drop("_delivery_id", "_line_no")
    assert dict(df.dtypes) == {
        "id": "bigint",
        "only": "double",
        "size": "double",
        "ID_": "string",
        "a.b": "double",
    }
    assert sorted(df.drop("only", "a.b").collect()) == [
        (1, 2.0, "x"),
        (2, None, " y "),
        (2**63 - 1, 1000.0, "007"),
    ]
    assert json.loads((tmp_path / "out" / "schema.json").read_text())[
        "text_columns"
    ] == ["ID"]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "line_text"
    ).collect() == [("too,short",)]


@pytest.mark.parametrize(
    ("n_rows", "label", "errors"),
    [
        (10000, "int(id % 30 = 0)", []),
        (9999, "int(id = 0)", ["rate_low", "too_few_rows"]),
        (10000, "nullif(id % 4, 0)", ["null_label", "bad_label", "rate_high"]),
        (10000, None, ["missing_column"]),
    ],
)
def test_validation_writes_report_and_sets_exit_code(
    spark, tmp_path, n_rows, label, errors
):
    columns = [
        "id as transaction_id",
        "id as transaction_dt",
        "1d as transaction_amt",
        "if(id < 9, 'x', null) as note",
    ]
    spark.range(n_rows).selectExpr(
        *columns, *[f"{label} as is_fraud"] * bool(label)
    ).write.parquet(f"{tmp_path}/in")
    args = [
        f"--input-path={tmp_path}/in",
        f"--report-path={tmp_path}/r.json",
        f"--status-path={tmp_path}/status",
    ]
    assert main(["validate-table", *args]) == int(bool(errors))
    report = json.loads((tmp_path / "r.json").read_text())
    assert report["errors"] == errors
    assert report["high_missing_columns"] == report["categorical_columns"] == ["note"]
    assert (tmp_path / "status").read_text() == ("FAIL" if errors else "PASS")


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("command", ["check-schema", "check-quality"])
def test_delivery_checks_fail_on_invalid_files_and_pass_on_missing_input(
    odd_dir, tmp_path, caplog, command
):
    assert main([command, "--lines-path", table_path(odd_dir, "csv_lines")]) == 1
    with caplog.at_level(logging.WARNING):
        assert main([command, "--lines-path", f"{tmp_path}/absent"]) == 0
    assert "Nothing was delivered" in caplog.text


@pytest.mark.usefixtures("spark")
def test_validation_rules_are_loaded_from_schema_file(odd_dir, tmp_path):
    (tmp_path / "lenient.toml").write_text("[ranges]\ntransaction_amt = [-10, 60000]\n")
    lines_path = table_path(odd_dir, "csv_lines")
    assert (
        main(
            [
                "check-schema",
                "--lines-path",
                lines_path,
                "--schema-path",
                f"{tmp_path}/lenient.toml",
            ]
        )
        == 0
    )


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    files = {12: ["id,x", "", *[f"{n},{n * n}" for n in range(3000)]], 3: ["id"]}
    (tmp_path / "in").mkdir()
    for delivery_id, lines in files.items():
        (tmp_path / "in" / f"feed-2-{delivery_id}.csv").write_text(
            "\n".join(lines) + "\n"
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        actual = receive_files(spark, f"{tmp_path}/in", f"{tmp_path}/lines").collect()
    assert sorted(actual) == sorted(
        (d, n, text) for d, lines in files.items() for n, text in enumerate(lines)
    )
