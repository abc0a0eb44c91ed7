"""Tests for table storage, including retries, partial writes and overwrite protection."""

import os
from types import SimpleNamespace

import pytest

from riskweave.sources.batch_tables import AppendTable, RangeIndexedTable, UpsertTable
from riskweave.sources.storage import (
    materialize,
    scratch_scope,
    get_shared_dir,
    write_table,
)
from riskweave.sources.tables import (
    collect_bounded,
    count_non_null_by_partition,
    records_to_df,
)

SCHEMA = "name string, value int"


def make_entries_df(spark, values):
    return records_to_df(
        spark,
        [{"name": name, "value": value} for name, value in values.items()],
        SCHEMA,
    )


@pytest.mark.parametrize("merge_every", [2, 100])
def test_upsert_keeps_latest_row_per_key_and_supports_retries(
    spark, tmp_path, merge_every
):
    table = UpsertTable(spark, f"{tmp_path}/table", SCHEMA, ["name"], merge_every)
    for batch_id, values in [
        (0, {"a": 1, None: 2}),
        (1, {"z": 9}),
        (1, {"a": 3, "b": 4}),
        (2, {None: None}),
    ]:
        table.write(make_entries_df(spark, values), batch_id)
    assert dict(table.read().collect()) == {"a": 3, "b": 4, None: None}
    assert dict(table.read(before=1).collect()) == {"a": 1, None: 2}
    assert dict(
        table.lookup(make_entries_df(spark, {None: 0, "c": 0}), before=2).collect()
    ) == {None: 2}


def test_compaction_reduces_directories_scanned(spark, tmp_path):
    table = UpsertTable(spark, f"{tmp_path}/table", SCHEMA, ["name"], merge_every=2)
    for batch_id in range(7):
        table.accumulate(
            make_entries_df(spark, {"all": 1, f"own {batch_id}": batch_id}), batch_id
        )
    current_df = UpsertTable(
        spark, f"{tmp_path}/table", SCHEMA, ["name"], merge_every=2
    ).read()
    assert dict(current_df.collect()) == {"all": 7} | {
        f"own {batch_id}": batch_id for batch_id in range(7)
    }
    scanned_dirs = {
        "/".join(file.split("/")[-3:-1]) for file in current_df.inputFiles()
    }
    assert scanned_dirs == {
        "table_merged/batch_id=3",
        "table_merged/batch_id=5",
        "table/batch_id=6",
    }


def test_lookup_pushes_down_key_range_filter(spark, tmp_path, capsys):
    table = UpsertTable(spark, f"{tmp_path}/table", SCHEMA, ["value"])
    table.write(make_entries_df(spark, {"a": 1, "b": 5, "c": 9}), 0)
    result_df = table.lookup(make_entries_df(spark, {"x": 4, "y": 5}))
    result_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(value,4),LessThanOrEqual(value,5)"
        in capsys.readouterr().out
    )
    assert result_df.collect() == [("b", 5)]


def test_uncommitted_batch_is_ignored_and_batch_id_is_reused(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", SCHEMA)
    table.write(make_entries_df(spark, {"a": 1}), 0)
    uncommitted_writer = make_entries_df(spark, {"b": 2}).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{table.path}/batch_id=1")
    assert table.read().collect() == [("a", 1)]
    table.append_new(make_entries_df(spark, {"a": 5, "c": 3}), ["name"])
    assert sorted(table.read().collect()) == [("a", 1), ("c", 3)]
    assert table.batch_ids() == [0, 1]


def test_range_indexed_table_scans_only_overlapping_batches(spark, tmp_path):
    table = RangeIndexedTable(spark, f"{tmp_path}/journal", SCHEMA, ranged_by="value")
    batches = [{"a": -9, "b": -5}, {}, {"c": -4, "d": 20}, {"e": 3}]
    ranges = [
        table.record(make_entries_df(spark, values), batch_id)
        for batch_id, values in enumerate(batches)
    ]
    assert ranges == [(-9, -5), None, (-4, 20), (3, 3)]
    result_df = table.between(-4, 5, before=3)
    assert result_df.collect() == [("c", -4, 2)]
    assert all("batch_id=2" in file for file in result_df.inputFiles())


def test_write_table_does_not_overwrite_unmanaged_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    spark.range(2).write.parquet(f"{tmp_path}/input")
    for path in (tmp_path, tmp_path / "notes.txt", tmp_path / "input"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_materialized_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        assert file.startswith(
            spark.conf.get("spark.checkpoint.dir")
        ) and os.path.exists(file)
    assert not os.path.exists(file)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3)) == 3
    with pytest.raises(ValueError, match="at most 3"):
        collect_bounded(spark.range(4), 3)


def test_counts_non_null_values_from_parquet_footers(spark, tmp_path):
    df = make_entries_df(spark, {"a": None, None: None, "b": 1}).selectExpr(
        "*", "int(name is null) as part"
    )
    write_table(df, f"{tmp_path}/table", ["part"])
    assert count_non_null_by_partition(
        spark, f"{tmp_path}/table", "part", ["name", "value"]
    ) == {0: 3, 1: 0}


def test_partitioned_write_does_not_buffer_or_spill(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    df = session.range(0, 3000, 1, 2).selectExpr("id", "string(id % 3) split")
    sc.addJobTag(tag := "partitioned-write")
    try:
        stored_df = write_table(df, f"{tmp_path}/table", ["split"])
    finally:
        sc.removeJobTag(tag)
    assert sorted(stored_df.collect()) == df.collect()

    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    (job_id,) = scala_sc.statusTracker().getJobIdsForTag(tag)
    (stage_id,) = sc.statusTracker().getJobInfo(job_id).stageIds
    assert scala_sc.statusStore().lastStageAttempt(stage_id).peakExecutionMemory() == 0
