"""Tests that results are unchanged after executors lose their shuffle files and cached blocks."""

import pytest

from tabkit.llm import jobs
from tabkit.llm.chat import audit_chats
from tests.llm.test_plans import chats


def simulate_executor_loss(spark) -> int:
    """Invalidate shuffle outputs and cached RDDs, and return the number of registered shuffles."""
    sc = spark.sparkContext
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in sc._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    return tracker.shuffleStatuses().size()


def audited_chats(spark, data_dir):
    return audit_chats(chats(spark, data_dir))


@pytest.mark.parametrize(
    "job",
    [
        jobs.exact_dedup,
        jobs.embedding_dedup,
        jobs.simhash_dedup,
        jobs.line_dedup,
        jobs.source_mixture,
        jobs.piece_samples,
        audited_chats,
    ],
)
def test_recomputed_stages_return_the_same_rows(spark, tiny_dir, job):
    rdd = job(spark, tiny_dir).rdd
    before = sorted(map(repr, rdd.collect()))
    assert simulate_executor_loss(spark)
    assert sorted(map(repr, rdd.collect())) == before != []
