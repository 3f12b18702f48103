"""Tests for input readers and idempotent, crash-safe writes. File contents are synthetic."""

from types import SimpleNamespace

import pytest

from tabkit.errors import InputError, SizeLimitExceededError
from tabkit.runtime import collect_at_most, get_checkpoint_dir, create_small_df
from tabkit.sources import csv_files
from tabkit.sources.batches import BatchStore, KeyedTable, load_incrementally
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table
from tests.helpers import collect_tuples, read_report, settings

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def test_read_table_rejects_schema_mismatch(spark, tmp_path):
    spark.sql("SELECT '3' AS class_no").write.parquet(
        str(tmp_path / "garment_classes.parquet")
    )
    with pytest.raises(
        InputError, match="must be bigint but is string.*class_name.*absent"
    ):
        read_table(spark, str(tmp_path), "garment_classes")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="table epoch_log cannot be read"):
        read_table(spark, str(tmp_path), "epoch_log")


def test_output_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(InputError, match="pattern"):
        Output(spark, tmp_path / "run[1]")


def test_collect_at_most_enforces_row_limit(spark):
    assert len(collect_at_most(spark.range(5), 5)) == 5
    with pytest.raises(SizeLimitExceededError):
        collect_at_most(spark.range(6), 5)


def test_output_defaults_to_unique_path_under_checkpoint_dir(spark):
    output_dirs = {Output.of_job(spark, "job", None).folder for _ in range(2)}
    assert len(output_dirs) == 2
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in output_dirs
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_table_is_replaced_only_after_successful_write(spark, tmp_path):
    output = Output(spark, tmp_path)
    output.write_table("t", spark.range(3))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('half-way')) AS id"
    )
    with pytest.raises(Exception, match="half-way"):
        output.write_table("t", failing_df)
    assert spark.read.parquet(output.path("t")).count() == 3
    assert output.write_table("t", spark.range(5)).count() == 5
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert list(backup_dir.glob("*.parquet"))


def test_report_overwrites_existing_file(spark, tmp_path):
    for text in ("first and longer", "zwölf"):
        Output(spark, tmp_path).report("r", [{"text": text}])
    assert read_report(tmp_path, "r") == [{"text": "zwölf"}]


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    with pytest.raises(SimulatedCrash), store.writing(0) as batch_dir:
        spark.range(9).write.parquet(f"{batch_dir}/rows")
        raise SimulatedCrash
    assert store.committed() == []
    with store.writing(0) as batch_dir:
        spark.range(2).write.parquet(f"{batch_dir}/rows")
    assert store.read("rows").count() == 2


def test_incremental_load_processes_each_unit_once(spark, tmp_path):
    calls = []

    def load(batch_df, batch_dir):
        calls.append("".join(sorted(row.unit for row in batch_df.collect())))

    for units in ("abcab", "abcdee", "edcba"):
        df = create_small_df(spark, units, "unit string")
        load_incrementally(BatchStore(spark, str(tmp_path)), df, "unit", load)
    assert calls == ["aabbc", "dee"]


@pytest.mark.parametrize("n_buckets", [None, 3])
def test_keyed_table_returns_latest_row_per_key_across_snapshots(
    spark, tmp_path, monkeypatch, n_buckets
):
    table = KeyedTable(spark, str(tmp_path), ["k"], 2, n_buckets)
    expected = {}
    for batch_id in (0, 1, 2, 2, 9, 10, 11):
        changes = {key: 100 - batch_id for key in (batch_id, batch_id % 2)}
        table.upsert(batch_id, create_small_df(spark, changes.items(), "k int, v int"))
        expected |= changes
        assert sorted(collect_tuples(table.current())) == sorted(expected.items())
    assert {path.name for path in tmp_path.glob("snapshot=*")} == {
        "snapshot=2",
        "snapshot=10",
    }

    monkeypatch.setattr(
        BatchStore, "committed", lambda _: pytest.fail("all batches were listed")
    )
    (tmp_path / "batch=11" / "_COMMITTED").unlink()
    assert {row.k for row in table.current().collect()} == expected.keys() - {11}


def test_upsert_backlog_commits_each_batch_separately(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], snapshot_every=2)
    schema = "k int, day int"
    table.upsert_backlog(create_small_df(spark, [], schema), "day")
    table.upsert_backlog(
        create_small_df(spark, [(1, 10), (2, 9), (1, 9), (3, 100)], schema), "day"
    )
    assert table.batches.committed() == [9, 10, 100]
    assert sorted(collect_tuples(table.current())) == [(1, 10), (2, 9), (3, 100)]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "a b+%.csv": ["h", *(f"{n}" * (n % 3) for n in range(900))],
        "b.csv": ["h", "", "h"],
    }
    for (name, lines), line_ending in zip(files.items(), ("\n", "\r\n")):
        (tmp_path / name).write_text(line_ending.join(lines) + line_ending, newline="")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual_df = csv_files.read_csv_lines(spark, str(tmp_path))
    assert sorted(collect_tuples(actual_df)) == [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def test_landing_files_round_trip_fields_and_include_header(spark, tmp_path):
    fields = {
        "1,2": ("1", "2"),
        ',""': (None, None),
        "a,b": ("a", "b"),
        " x\r,y ": (" x\r", "y "),
        '"3,""4""",\\': ('3,"4"', "\\"),
        "#,é\r": ("#", "é\r"),
    }
    rows = [
        (name, line_no, line)
        for name in ('é/1%,".csv', "007", "")
        for line_no, line in enumerate([*fields, "1,2"], start=2)
    ]
    landing_dir = str(tmp_path / "landed")
    csv_files.write_landing_files(
        create_small_df(spark, rows, LINES_SCHEMA).repartition(4), landing_dir, "ab"
    )
    landed_df = csv_files.read_landing_files(spark, landing_dir, "ab")
    assert sorted(collect_tuples(landed_df)) == sorted(
        (*row[:2], *fields[row[2]]) for row in rows
    )
    headers = [
        path.read_text().splitlines()[0] for path in tmp_path.glob("landed/part-*")
    ]
    assert headers == ["file_name,line_no,a,b"] * 4
