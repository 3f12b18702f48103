"""Exact deduplication that shuffles a few bytes per document, and full text only for candidates.

Based on Sanders, Schlag and Mueller, "Communication Efficient Algorithms for Fundamental Big Data
Problems" (2013):

1. Each partition sorts short fingerprints of its texts and sends them, Golomb-coded, to the owner
   of each fingerprint range.
2. Each owner responds with a bitmap flagging the fingerprints it received more than once.
3. Each partition rescans its rows alongside the responses. Unflagged rows are guaranteed unique.
4. Flagged rows (duplicate candidates) are shuffled and compared byte by byte.

Step 3 zips two RDDs because a DataFrame join with the responses would shuffle every text.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tabkit.errors import ResultValidationError, InputError
from tabkit.llm import golomb
from tabkit.llm.corpus import WHITE_SPACE, select_id_and_text
from tabkit.runtime import (
    checkpoint_df,
    create_small_df,
    repartition_by_keys,
    get_parallelism,
)

FINGERPRINTS_PER_OWNER = 2_000_000
# Each task buffers identical candidates into bundles and flushes them at this memory limit.
BUNDLE_BYTES = 16 << 20

_BYTES_PER_MEMBER = 160
_MESSAGE = "sender int, owner int, n_rows long, n_values int, code binary"
_BUNDLE = "text_sha256 string, normalised binary, n_chars int, doc_ids array<long>"
_RESULT = "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string"


def find_exact_duplicates(
    docs: DataFrame, *, false_suspect_rate: float = 0.001
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each (doc_id, text) row.

    Texts are duplicates if they match after removing ASCII whitespace; text_sha256 is the digest
    of that normalised form. Each group keeps its longest original text, breaking ties by smallest
    doc_id. `false_suspect_rate` is the false positive rate: the fraction of unique texts that are
    shuffled unnecessarily. It never affects the result.

    Null, empty and blank texts form one group. Texts are never truncated. Every occurrence of a
    repeated row counts towards its group, but only one row per group is kept. Null ids sort last
    when breaking ties. Empty input returns no rows.
    """
    if not false_suspect_rate > 0:
        raise InputError("false_suspect_rate must be positive")
    spark, n_rows = docs.sparkSession, docs.count()
    if not n_rows:
        return create_small_df(spark, [], _RESULT)
    n_owners = max(get_parallelism(spark), n_rows // FINGERPRINTS_PER_OWNER)
    exchange = _FingerprintExchange(
        n_owners, span=min(int(n_rows / false_suspect_rate), 2**62) // n_owners + 1
    )
    docs_rdd = (
        select_id_and_text(docs)
        .select("doc_id", F.length("text"), F.col("text").cast("binary"))
        .rdd
    )

    messages = spark.createDataFrame(
        docs_rdd.mapPartitionsWithIndex(exchange.send), _MESSAGE
    )
    responses = (
        repartition_by_keys(messages, "owner")
        .groupBy("owner")
        .applyInArrow(_add_response_bitmaps, f"{_MESSAGE}, bitmap binary")
        .repartitionById(docs_rdd.getNumPartitions(), "sender")
    )
    bundles_rdd = docs_rdd.zip(
        responses.rdd.mapPartitions(_attach_responses_to_first_row)
    ).mapPartitions(exchange.sift)
    bundles = spark.createDataFrame(bundles_rdd, _BUNDLE, verifySchema=False)
    return _verify(
        checkpoint_df(bundles.withColumn("bundle", F.monotonically_increasing_id()))
    )


@dataclass(frozen=True)
class _FingerprintExchange:
    """Per-partition side of the exchange. Each owner handles `span` consecutive fingerprints."""

    owners: int
    span: int

    def fingerprint(self, digest: bytes) -> int:
        return int.from_bytes(digest) % (self.owners * self.span)

    def send(self, partition_id: int, rows: Iterable[Row]) -> Iterator[tuple]:
        """Yield one message per owner, including each fingerprint at most twice."""
        fingerprints = (self.fingerprint(_normalise(text)[1]) for _, _, text in rows)
        values, counts = np.unique(
            np.fromiter(fingerprints, np.int64), return_counts=True
        )
        owners, starts = np.unique(values // self.span, return_index=True)
        for owner, start, stop in zip(
            owners.tolist(), starts, [*starts[1:], len(values)]
        ):
            offsets = np.repeat(
                values[start:stop] % self.span, np.minimum(counts[start:stop], 2)
            )
            yield partition_id, owner, int(counts[start:stop].sum()), len(
                offsets
            ), golomb.encode(offsets)

    def receive(self, answers: Iterable[Row]) -> dict[int, int]:
        """Map each fingerprint this partition sent to its duplicate flag in the response."""
        duplicate_flags = {}
        for response in answers:
            values = (
                golomb.decode(response.code, response.n_values)
                + response.owner * self.span
            )
            bits = np.unpackbits(np.frombuffer(response.bitmap, np.uint8))
            duplicate_flags.update(zip(values.tolist(), bits.tolist()))
        return duplicate_flags

    def sift(self, rows: Iterable[tuple[Row, list[Row] | None]]) -> Iterator[tuple]:
        """Yield bundles of matching rows. Only candidate bundles include the text, once each."""
        duplicate_flags = {}
        candidates = defaultdict(list)
        buffered_bytes = 0
        for (doc_id, n_chars, text), responses in rows:
            if responses:
                duplicate_flags = self.receive(responses)
            normalised, digest = _normalise(text)
            is_candidate = duplicate_flags.get(self.fingerprint(digest))
            if is_candidate is None:
                raise ResultValidationError(
                    "the documents changed between two readings; pin them first"
                )
            if not is_candidate:
                yield digest.hex(), None, n_chars, [doc_id]
                continue
            members = candidates[digest, normalised]
            buffered_bytes += _BYTES_PER_MEMBER + (0 if members else len(normalised))
            members.append((-n_chars, doc_id is None, doc_id))
            if buffered_bytes > BUNDLE_BYTES:
                yield from _group_candidates_by_text(candidates)
                candidates, buffered_bytes = defaultdict(list), 0
        yield from _group_candidates_by_text(candidates)


def _normalise(text: bytes) -> tuple[bytes, bytes]:
    """Remove whitespace and return the normalised text and its SHA-256 digest."""
    normalised = bytes(text).translate(None, WHITE_SPACE.encode())
    return normalised, hashlib.sha256(normalised).digest()


def _add_response_bitmaps(messages: pa.Table) -> pa.Table:
    """Add a duplicate bitmap to each message. `code` is echoed back because tasks are stateless."""
    counts = messages["n_values"].to_pylist()
    values = np.concatenate(
        list(map(golomb.decode, messages["code"].to_pylist(), counts))
    )
    _, inverse, occurrences = np.unique(values, return_inverse=True, return_counts=True)
    masks = np.split(occurrences[inverse] > 1, np.cumsum(counts)[:-1])
    return messages.append_column(
        "bitmap", pa.array(np.packbits(m).tobytes() for m in masks)
    )


def _attach_responses_to_first_row(
    answers: Iterable[Row],
) -> Iterator[list[Row] | None]:
    """Yield one item per row in the source partition: all responses first, then None padding."""
    if answers := list(answers):
        yield answers
        yield from repeat(None, sum(response.n_rows for response in answers) - 1)


def _group_candidates_by_text(
    candidates: dict[tuple[bytes, bytes], list[tuple]],
) -> Iterator[tuple]:
    """Yield one row per normalised text, listing the id of the preferred document first."""
    for (digest, normalised), members in candidates.items():
        members.sort()
        yield digest.hex(), normalised, -members[0][0], [
            doc_id for _, _, doc_id in members
        ]


def _verify(bundles: DataFrame) -> DataFrame:
    """Merge bundles with byte-identical text, aggregating only their sizes and top-ranked members."""
    best_id = F.col("doc_ids")[0]
    sort_key = F.struct(
        -F.col("n_chars"), best_id.isNull(), best_id.alias("doc_id"), "bundle"
    )
    size = F.size("doc_ids").cast("long")
    candidates = bundles.filter("normalised IS NOT NULL")
    text_window = Window.partitionBy("text_sha256", "normalised")
    group_stats = candidates.select(
        "bundle",
        F.min(sort_key).over(text_window).alias("winner"),
        F.sum(size).over(text_window).alias("group_size"),
    )
    unique_df = bundles.filter("normalised IS NULL").withColumns(
        {"winner": sort_key, "group_size": size}
    )
    return (
        unique_df.unionByName(candidates.join(group_stats.hint("merge"), "bundle"))
        .select("*", F.posexplode("doc_ids").alias("place", "doc_id"))
        .select(
            "doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            F.expr("bundle = winner.bundle AND place = 0").alias("kept"),
            "text_sha256",
        )
    )
