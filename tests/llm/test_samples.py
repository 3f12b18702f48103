"""Tests for bounded stratified sampling, using a full sort as the reference."""

from pyspark.sql import functions as F

from tabkit.functions.draws import uniform
from tabkit.llm.samples import bounded_stratified_sample
from tests.llm.corpora import collect_multiset


def test_duplicates_do_not_displace_other_rows_in_their_stratum(spark):
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "IF(id < 20200, 'rare', 'common') AS lang", "greatest(id, 20000) AS text"
    )
    sort_key = uniform("sample", 0, "text")
    rare, common = (
        collect_multiset(
            df.filter(F.col("lang") == lang).distinct().orderBy(sort_key).limit(50)
        )
        for lang in ("rare", "common")
    )
    assert (
        collect_multiset(bounded_stratified_sample(df, "lang", 50, sort_key))
        == rare + common
    )
