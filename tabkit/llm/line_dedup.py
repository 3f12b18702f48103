"""Removing boilerplate: lines that many documents share. Built-in functions only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.llm.corpus import WHITE_SPACE, select_id_and_text
from tabkit.llm.salting import join_salted, add_salt, salts
from tabkit.runtime import checkpoint_df


def drop_common_lines(
    docs: DataFrame, *, min_docs: int = 10, min_chars: int = 1
) -> DataFrame:
    """For every row (doc_id, text): doc_id, n_lines, n_dropped and the text that remains.

    Lines end at a line feed. A line's key is the line without ASCII white space at its ends and
    with A-Z in lower case. A key of `min_chars` or more characters that `min_docs` or more
    documents hold loses all its lines. Lines are shuffled as 128-bit hashes; a text is shuffled
    once, to meet the positions that it loses.

    A null or empty text is one empty line. Texts count in full at any length. Rows that are equal
    in id and text count as one document, and each gets its result; so rows without an id are told
    apart by their texts. An empty table gives no rows.
    """
    texts = select_id_and_text(docs).select(
        F.struct("doc_id", F.xxhash64("text").alias("version")).alias("document"),
        "text",
    )
    lines = F.split("text", "\n")
    hashed = (
        texts.select("document", F.posexplode(lines).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_chars)
        .select(
            "document", "position", _digest(_ascii_lower(F.col("line"))).alias("key")
        )
    )
    hashed = checkpoint_df(add_salt(hashed, "document"))
    common = (
        hashed.drop("position")
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("n_docs"), salts())
        .filter(F.col("n_docs") >= min_docs)
    )
    losses = (
        join_salted(hashed, common, ["key"], "left_semi")
        .groupBy("document")
        .agg(F.collect_set("position").alias("dropped"))
    )
    remaining = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return (
        texts.join(losses.hint("merge"), "document", "left")
        .withColumns({"lines": lines, "dropped": F.coalesce("dropped", F.array())})
        .select(
            "document.doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            F.size("dropped").cast("long").alias("n_dropped"),
            F.array_join(
                F.transform(remaining, lambda i: F.col("lines")[i]), "\n"
            ).alias("text"),
        )
    )


def _ascii_lower(line: Column) -> Column:
    """`lower` is much faster than `translate`, and does the same to a line that is all ASCII."""
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )


def _digest(key: Column) -> Column:
    return F.unhex(F.left(F.sha2(key, 256), F.lit(32)))
