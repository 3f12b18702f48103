"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Two fingerprints within Hamming distance r match in at least b - r of b bit blocks (Manku, Jain and
Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). Each combination of b - r blocks is
therefore used as a blocking key. Distinct fingerprints are sharded once per key and indexed in one
tree per shard, so a fingerprint only needs to query its own shards. The shard count and key width
scale with the corpus. Skewed shards are split into parts with one tree each, and those trees are
broadcast so the other parts can query them.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.llm.bk_tree import build_tree, search_tree
from tabkit.llm.components import components, find_local_roots
from tabkit.llm.corpus import select_id_and_text
from tabkit.llm.salting import join_salted, add_salt, salts
from tabkit.operators.lookup import broadcast_if_small, lookup
from tabkit.runtime import checkpoint_df, repartition_by_keys

HASH_SEED = 42
# Target number of fingerprints per shard, and per part of a skewed shard.
SHARD_SIZE = 512
PART_SIZE = 16_384
# Maximum number of shards a fingerprint is replicated to.
MAX_KEYS = 64

_SHINGLES_AT_ONCE = 65_535
_BYTES_PER_NODE = 24


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return doc_id, fingerprint (16 hex digits), component_id and kept per (doc_id, text) row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`; the search has no
    false negatives. component_id is the smallest doc_id in the connected component, and that
    document is marked as kept.

    Null, empty and blank texts get fingerprint zero and are matched as usual. Texts are never
    truncated. Duplicate rows get identical results. A row with a null id takes the component of a
    document with the same fingerprint, or null if there is none. Empty input gives empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise InputError(
            "shingle_words must be positive, and max_distance from 0 to 63"
        )

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    fingerprint = simhash_udf(F.col("text").cast("binary")).alias("fingerprint")
    hashed_df = checkpoint_df(
        add_salt(select_id_and_text(docs).select("doc_id", fingerprint), "doc_id")
    )
    nodes_df = checkpoint_df(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), salts())
    )
    trees_df = _build_shard_trees(nodes_df.filter("node IS NOT NULL"), max_distance)
    components_df = nodes_df.join(
        components(_find_links(trees_df, max_distance)).hint("merge"), "node", "left"
    )
    component = F.coalesce("component", "node")
    return join_salted(hashed_df, components_df, ["fingerprint"]).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bitwise majority of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while chunk := b"".join(islice(digests, _SHINGLES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def key_masks(max_distance: int, n_shards: int) -> list[int]:
    """Return the blocking key bitmasks. Fingerprints within `max_distance` share at least one key.

    More blocks give wider keys, but also more keys. Uses the fewest blocks whose keys can address
    `n_shards` shards, subject to MAX_KEYS. Narrower keys increase shard size but miss no matches.
    """
    for n_blocks in range(max_distance + 1, 65):
        bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]
        blocks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
        masks = list(map(sum, combinations(blocks, n_blocks - max_distance)))
        wide_enough = all(2 ** mask.bit_count() >= n_shards for mask in masks)
        if wide_enough or comb(n_blocks + 1, max_distance) > MAX_KEYS:
            break
    return masks


def _shard_ids(max_distance: int, shards_per_key: int) -> Column:
    """Return an array column with the fingerprint's shard id for each blocking key."""
    masks = np.array(key_masks(max_distance, shards_per_key), np.uint64).view(np.int64)
    shard_ids = []
    for key_idx, mask in enumerate(masks.tolist()):
        key_bits = F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))
        shard_ids.append(
            F.pmod(F.xxhash64(key_bits), F.lit(shards_per_key))
            + key_idx * shards_per_key
        )
    return F.array(*shard_ids)


def _build_shard_trees(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Build one BK-tree per row: shard, part, n_parts, members (fingerprint, node) and edges."""

    @F.arrow_udf("array<int>")
    def build_tree_udf(groups: pa.Array) -> pa.Array:
        return pa.array(
            (build_tree(group.values.to_numpy()) for group in groups),
            pa.list_(pa.int32()),
        )

    shard_ids = _shard_ids(max_distance, nodes_df.count() // SHARD_SIZE + 1)
    sharded_df = nodes_df.select(
        "fingerprint", "node", F.explode(shard_ids).alias("shard")
    )
    part_counts_df = sharded_df.groupBy("shard").agg(
        F.ceil(F.count("*") / PART_SIZE).alias("n_parts")
    )
    parts_df = (
        lookup(
            sharded_df,
            part_counts_df.filter("n_parts > 1"),
            ["shard"],
            weight="n_parts",
        )
        .fillna({"n_parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("fingerprint", "shard"), "n_parts"))
    )
    return checkpoint_df(
        repartition_by_keys(parts_df, "shard", "part")
        .groupBy("shard", "part", "n_parts")
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
        .withColumn("edges", build_tree_udf("members.fingerprint"))
    )


def _find_links(trees_df: DataFrame, max_distance: int) -> DataFrame:
    """Query each tree with its own members and those of later parts in the same shard."""
    searches_df = trees_df.select("members", "edges", F.col("members").alias("queries"))
    skewed_df = trees_df.filter("n_parts > 1")
    if n_nodes := skewed_df.agg(F.sum(F.size("members"))).first()[0]:
        queries_df = skewed_df.filter("part > 0").selectExpr(
            "shard", "members AS queries", "explode(sequence(0, part - 1)) AS part"
        )
        targets_df = broadcast_if_small(skewed_df, n_nodes * _BYTES_PER_NODE)
        searches_df = searches_df.union(
            queries_df.join(targets_df, ["shard", "part"]).select(*searches_df.columns)
        )
    return searches_df.mapInArrow(
        partial(_search_batches, radius=max_distance), "node long, other long"
    )


def _search_batches(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each search's matches, with at most one link per fingerprint."""
    for batch in batches:
        for members, edges, queries in zip(*batch.columns):
            hashes, nodes = (field.to_numpy() for field in members.values.flatten())
            query_hashes, query_nodes = (
                field.to_numpy() for field in queries.values.flatten()
            )
            ids, inverse = np.unique(
                np.concatenate([nodes, query_nodes]), return_inverse=True
            )
            roots = np.arange(len(ids))
            for query_idx, match_idx in search_tree(
                hashes, edges.values.to_numpy(), query_hashes, radius
            ):
                endpoints = (
                    roots[inverse[len(nodes) + query_idx]],
                    roots[inverse[match_idx]],
                )
                roots = find_local_roots(len(ids), *endpoints)[roots]
            if (non_root := ids[roots] != ids).any():
                yield pa.record_batch(
                    {"node": ids[non_root], "other": ids[roots[non_root]]}
                )
