"""Tests for running jobs from the command line."""

import pytest

from tabkit import cli
from tests.helpers import run_sql


def test_every_job_supports_help(capsys):
    for argv in (["--help"], *([name, "--help"] for name in cli.JOBS)):
        with pytest.raises(SystemExit) as exc_info:
            cli.main(argv)
        assert exc_info.value.code == 0
    assert "--lookback" in capsys.readouterr().out


def test_options_are_passed_to_the_job(spark, awkward_dir, tmp_path):
    io_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    cli.main(
        [
            "price_history_load",
            *io_args,
            "--tickers",
            "THIRTY",
            "FLAT",
            "--end",
            "2019-01-03",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_invalid_option_exits_with_error_message(spark, awkward_dir, tmp_path, capsys):
    io_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["price_forecast_job", *io_args, "--model", "guess"])
    assert (
        exc_info.value.code == 2 and "model must be one of" in capsys.readouterr().err
    )


def test_csv_folder_job_writes_accuracy_report(spark, tiny_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    sql = """SELECT file_name, list(line_text ORDER BY line_no) AS lines
        FROM loan_csv_lines GROUP BY file_name"""
    for row in run_sql(tiny_dir, sql).to_pylist():
        (tmp_path / "inbox" / row["file_name"]).write_bytes(
            "\n".join(row["lines"]).encode()
        )
    io_args = ["--input", str(tmp_path / "inbox"), "--output", str(tmp_path / "out")]
    cli.main(["loan_csv_folder_approval_job", *io_args])
    assert (tmp_path / "out" / "accuracy_report.txt").read_text().count(
        "Accuracy : "
    ) == 3
