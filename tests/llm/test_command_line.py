"""Tests for running the corpus jobs from the command line."""

import runpy
import sys

import pytest

from tabkit.llm import jobs
from tabkit.runtime import create_small_df


@pytest.fixture
def command(monkeypatch):
    def run_cli(*args) -> None:
        monkeypatch.setattr(sys, "argv", ["tabkit.llm", *map(str, args)])
        runpy.run_module("tabkit.llm", run_name="__main__")

    return run_cli


def test_every_job_supports_help_flag(command):
    for name in jobs.__all__:
        with pytest.raises(SystemExit) as exc_info:
            command(name, "--help")
        assert exc_info.value.code == 0


def test_source_mixture_accepts_per_source_weights(spark, command, tiny_dir, tmp_path):
    weight_args = "--sources", "src1", "src2", "--weights", 3, 1
    command("source_mixture", "--input", tiny_dir, "--output", tmp_path, *weight_args)
    shares = spark.read.parquet(str(tmp_path / "result")).select(
        "source", "target_share"
    )
    assert dict(shares.collect()) == {"src1": 0.75, "src2": 0.25}


def test_line_dedup_writes_cleaned_texts(spark, command, tiny_dir, tmp_path):
    command("line_dedup", "--input", tiny_dir, "--output", tmp_path, "--min-docs", 1)
    cleaned = spark.read.parquet(str(tmp_path / "cleaned")).collect()
    assert cleaned and not any(row.text.strip() for row in cleaned)


def test_chat_texts_accepts_template_options(spark, command, tmp_path):
    schema = (
        "conv_id int, turn int, message_id string, seq int, kind string, role string"
    )
    # A synthetic event.
    events = create_small_df(
        spark, [(1, 0, "m", 0, "create", "user", "hi")], f"{schema}, text string"
    )
    events.write.parquet(str(tmp_path / "chat_events.parquet"))
    command(
        "chat_texts", "--input", tmp_path, "--output", tmp_path, "--end-mark", "<end>"
    )
    (row,) = spark.read.parquet(str(tmp_path / "result")).collect()
    assert row.formatted == "<|role|>user<|text|>hi<end>"
