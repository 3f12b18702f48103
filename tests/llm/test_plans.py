"""Tests for the physical plans of the corpus operators."""

import re

import pytest
from pyspark.sql import functions as F

from tabkit.llm import jobs
from tabkit.llm.chat import format_chats


@pytest.fixture
def steps_of(capsys):
    def get_plan_nodes(df) -> list[str]:
        df.explain("formatted")
        return re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.M)

    return get_plan_nodes


@pytest.fixture(scope="module")
def many_files(spark, tiny_dir, tmp_path_factory) -> str:
    """Write the tables with one file per core to mimic large inputs."""
    data_dir = tmp_path_factory.mktemp("many_files")
    n_cores = spark.sparkContext.defaultParallelism
    for name in ("documents.parquet", "conversations.parquet"):
        df = spark.read.parquet(f"{tiny_dir}/{name}")
        df.repartition(n_cores).write.parquet(f"{data_dir}/{name}")
    return str(data_dir)


def chats(spark, data_dir):
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return format_chats(
        turns.selectExpr("*", "turn message_id", "turn seq", "'create' kind")
    )


@pytest.mark.parametrize("job", [jobs.line_dedup, jobs.source_mixture, chats])
def test_plan_has_no_python_udfs(spark, tiny_dir, steps_of, job):
    assert not re.search(
        "Python|Arrow|Pandas", " ".join(steps_of(job(spark, tiny_dir)))
    )


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (jobs.language_id, 0),
        (jobs.piece_samples, 0),
        (jobs.source_mixture, 1),
        (chats, 1),
    ],
)
def test_plan_has_no_unnecessary_shuffles(spark, many_files, steps_of, job, n_shuffles):
    nodes = steps_of(job(spark, many_files))
    assert nodes.count("Exchange") == n_shuffles and nodes.count("ArrowEvalPython") <= 1


def test_single_file_input_is_repartitioned(spark, tiny_dir):
    assert (
        jobs.piece_samples(spark, tiny_dir)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
