"""Corpus table schemas and row-handling helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators.lookup import broadcast_if_small
from tabkit.runtime import checkpoint_df, repartition_by_keys
from tabkit.sources.tables import read_columns

TABLES = {
    "documents": {
        "doc_id": "bigint|int",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint|int",
    },
    "labels": {"doc_id": "bigint|int", "quality": "int|bigint"},
    "embeddings": {
        "vec_id": "bigint|int",
        "embedding": "array<float>|array<double>",
        "label": "int|bigint|string",
    },
    "conversations": {
        "conv_id": "bigint|int",
        "turn": "bigint|int",
        "role": "string",
        "text": "string",
    },
    "chat_events": {
        "conv_id": "bigint|int|string",
        "turn": "bigint|int",
        "message_id": "bigint|int|string",
        "seq": "bigint|int",
        "kind": "string",
        "role": "string",
        "text": "string",
    },
}

# ASCII whitespace: the characters that `bytes.split()` splits on.
WHITE_SPACE = " \t\n\x0b\x0c\r"

_FOLDS = 5
_BROADCAST_BYTES_PER_ID = 48


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and validate it against its schema in TABLES."""
    return read_columns(spark, data_dir, name, TABLES[name])


def repartition_if_needed(docs: DataFrame) -> DataFrame:
    """Repartition by doc_id if the input files are too few and too small to use all cores."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        0 < len(docs.inputFiles()) < parallelism
        and docs.rdd.getNumPartitions() <= parallelism
    )
    return repartition_by_keys(docs, "doc_id") if needs_repartition else docs


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select doc_id cast to long, and text with nulls replaced by empty strings."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def row_key() -> list[Column]:
    """Return the key columns for deterministic sampling: doc_id, or text when doc_id is null."""
    doc_id = F.col("doc_id").cast("long")
    return [doc_id, F.when(doc_id.isNull(), F.col("text"))]


def held_out() -> Column:
    """Return whether a document is in the 20% holdout split. False if doc_id is null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % _FOLDS).eqNullSafe(0)


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter `docs` using `keep_flags`, which has one (doc_id, kept) row per input row.

    Among rows sharing an id, one is retained if any is flagged as kept. Rows with a null id cannot
    be matched and are all retained. No text is shuffled as long as the ids with dropped rows are
    few enough to broadcast.
    """
    affected_ids = checkpoint_df(
        keep_flags.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
    )
    n_affected, n_duplicate_ids = affected_ids.agg(
        F.count("*"), F.count_if("kept")
    ).first()

    def join_on_ids(ids: DataFrame, n_ids: int, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"), n_ids * _BROADCAST_BYTES_PER_ID)
        return docs.alias("docs").join(
            ids.alias("ids"), F.expr("docs.doc_id = ids.doc_id"), how
        )

    unaffected_docs = join_on_ids(affected_ids, n_affected, "left_anti")
    if not n_duplicate_ids:
        return unaffected_docs
    duplicate_docs = join_on_ids(
        affected_ids.filter("kept"), n_duplicate_ids, "left_semi"
    )
    longest_row = F.max_by(F.struct("*"), F.struct(F.length("text"), "text")).alias(
        "row"
    )
    return unaffected_docs.union(
        duplicate_docs.groupBy("doc_id").agg(longest_row).select("row.*")
    )
