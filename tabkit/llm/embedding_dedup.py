"""Near-duplicate detection for embeddings: hash-table candidates verified by cosine similarity.

Identical vectors are deduplicated first. Key width grows with the number of vectors, so most
buckets are singletons and are dropped before any embeddings are shuffled to them. Large buckets
are split into slices, and each pair of slices forms an independent tile. Each tile emits only
link counts and one edge per vector.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.functions.draws import DEFAULT_SEED, uniform
from tabkit.llm.components import components, find_local_roots
from tabkit.llm.quantisation import Quantiser, fit_quantiser, unit_vectors
from tabkit.llm.salting import join_salted, add_salt, salts
from tabkit.llm.samples import bounded_stratified_sample
from tabkit.operators.lookup import lookup
from tabkit.operators.versions import latest_per_key
from tabkit.runtime import checkpoint_df, repartition_by_keys

SLICE_SIZE = 512
# Maximum number of vector lengths (e.g. from different models) that get their own hash tables.
MAX_LENGTHS = 16
# Sample one in PROBE_EVERY vectors to detect hot buckets (more than about HOT_BUCKET vectors).
PROBE_EVERY = 64
HOT_BUCKET = 1024

# Extra key bits beyond the bit length of the vector count.
_SPARE_BITS = 4
_PAIRS_AT_ONCE = 16_384
_BUCKET = ["label", "length", "table", "key"]
_FOUND = "row long, n_links long, node long, other long"
_USABLE = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> abs(x) < double('inf'))
"""


def find_embedding_duplicates(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.98,
    recall: float = 0.999,
    sample_rows: int = 4096,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each (vec_id, embedding, label) row.

    Vectors with the same label and length are linked if their double-precision cosine similarity
    is at least `min_cosine`. component_id is the smallest vec_id in the connected component, and
    that vector is kept. There are no false positives. The hash tables for each length are fitted
    on at most `sample_rows` vectors, targeting `recall` for pairs exactly at `min_cosine` and
    higher recall for closer pairs. Every vector is indexed; vectors of a rare length share one
    bucket and are compared exhaustively.

    Vectors that are null, empty or all zero, contain a null or non-finite element, or have a null
    label or id are kept without links. Duplicate rows link to each other. Empty input returns no
    rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise InputError("min_cosine and recall must be above 0 and at most 1")
    input_df = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    valid_df = input_df.filter(_USABLE).withColumn("length", F.size("embedding"))
    result = input_df.filter(f"({_USABLE}) IS NOT TRUE").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    length_counts = valid_df.groupBy("length").count()
    quantisers = {}
    for length, n_vectors in length_counts.orderBy(F.desc("count"), "length").take(
        MAX_LENGTHS
    ):
        if n_vectors > SLICE_SIZE or not quantisers:
            sample = _sample_unit_vectors(
                valid_df.filter(F.col("length") == length), sample_rows, seed
            )
            key_bits = n_vectors.bit_length() + _SPARE_BITS
            quantisers[length] = fit_quantiser(
                sample, key_bits, min_cosine, recall, seed
            )
    if quantisers:
        result = result.union(_assign_components(valid_df, quantisers, min_cosine))
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def _sample_unit_vectors(df: DataFrame, size: int, seed: int) -> np.ndarray:
    """Return the distinct unit vectors in a sample of at most `size` rows."""
    sample = bounded_stratified_sample(
        df, "length", size, uniform("quantiser", seed, "vec_id")
    )
    vectors = sample.select("embedding").toArrow()["embedding"].combine_chunks()
    return np.unique(_to_unit_vectors(vectors), axis=0)


def _to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    return unit_vectors(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _assign_components(
    valid_df: DataFrame, quantisers: Mapping[int, Quantiser], min_cosine: float
) -> DataFrame:
    content_hash = F.struct(
        *(F.xxhash64(F.lit(i), "label", "embedding") for i in (0, 1))
    )
    salted_df = add_salt(valid_df.withColumn("content", content_hash), "vec_id")
    distinct_df = _hash_distinct_vectors(salted_df, quantisers)
    compare = partial(_compare_tile_batches, min_cosine=min_cosine)
    edges = checkpoint_df(_build_tiles(distinct_df).mapInArrow(compare, _FOUND))
    degrees = edges.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    assignments = (
        distinct_df.join(degrees.hint("merge"), "row", "left")
        .join(components(edges).hint("merge"), "node", "left")
        .selectExpr(
            "content",
            "salts",
            "zeroifnull(n_links) + weight - 1 AS n_links",
            "coalesce(component, node) AS component_id",
        )
    )
    return join_salted(salted_df, assignments, ["content"]).select(
        "vec_id", "n_links", "component_id"
    )


def _hash_distinct_vectors(
    salted_df: DataFrame, quantisers: Mapping[int, Quantiser]
) -> DataFrame:
    """Return each label's distinct vectors with their minimum id, row count and hash keys."""

    @F.arrow_udf("array<long>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        key_iters = {
            length: iter(
                quantiser.keys(_to_unit_vectors(vectors.filter(lengths == length)))
            )
            for length, quantiser in quantisers.items()
            if length in lengths
        }
        keys = (
            next(key_iters[length]) if length in key_iters else [0]
            for length in lengths.tolist()
        )
        return pa.array(keys, pa.list_(pa.int64()))

    distinct_df = salted_df.groupBy("content", "label", "length").agg(
        F.first("embedding").alias("embedding"),
        F.min("vec_id").alias("node"),
        F.count("*").alias("weight"),
        salts(),
    )
    return checkpoint_df(
        distinct_df.withColumns(
            {"keys": compute_keys("embedding"), "row": F.monotonically_increasing_id()}
        )
    )


def _candidate_bucket_entries(distinct_df: DataFrame) -> DataFrame:
    """Return the entries of buckets that may contain a new pair, with the exact bucket `size`.

    The entries take more space than the vectors, so they are shuffled once and counted with a
    window. Only hot buckets are aggregated first and joined back with a salt. Hot-bucket sampling
    affects only the execution strategy, not the result.
    """
    key_cols = F.col("keys")[0].alias("first_key"), F.posexplode("keys").alias(
        "table", "key"
    )
    entries = distinct_df.select("row", "label", "length", *key_cols)
    sampled_counts = (
        entries.filter(F.xxhash64("row") % PROBE_EVERY == 0).groupBy(*_BUCKET).count()
    )
    hot_buckets = sampled_counts.filter(F.col("count") * PROBE_EVERY > HOT_BUCKET)
    flagged_df = lookup(entries, hot_buckets, _BUCKET, weight="count")
    bucket_window = Window.partitionBy(*_BUCKET)
    same_first_key = F.min("first_key").over(bucket_window) == F.max("first_key").over(
        bucket_window
    )
    cold_df = (
        flagged_df.filter("count IS NULL")
        .withColumns(
            {"size": F.count("*").over(bucket_window), "all_met": same_first_key}
        )
        .filter((F.col("table") == 0) | ~F.col("all_met"))
        .drop("all_met")
    )
    hot_df = add_salt(flagged_df.filter("count IS NOT NULL"), "row")
    hot_df = join_salted(
        hot_df,
        hot_df.groupBy(*_BUCKET).agg(F.count("*").alias("size"), salts()),
        _BUCKET,
    )
    return checkpoint_df(cold_df.unionByName(hot_df).filter("size > 1").drop("count"))


def _slice_buckets(entries: DataFrame) -> DataFrame:
    """Add `slice` and `n_partners`; each entry is compared with slices 0 to `n_partners` - 1.

    A large cluster fills a bucket in every table. Entries with the bucket's most frequent first
    key were already compared with each other in the first table ("settled"), so they are compared
    only with the remaining entries.
    """
    oversized_df = entries.filter((F.col("size") > SLICE_SIZE) & (F.col("table") > 0))
    first_key_counts = oversized_df.groupBy(*_BUCKET, "first_key").count()
    top_keys = latest_per_key(first_key_counts, _BUCKET, ["count"]).toDF(
        *_BUCKET, "settled_key", "n_settled"
    )
    is_settled = F.expr("first_key <=> settled_key")
    n_settled = F.zeroifnull("n_settled")
    n_pending_slices = F.ceil((F.col("size") - n_settled) / SLICE_SIZE)
    n_settled_slices = F.ceil(n_settled / SLICE_SIZE)
    slice_offset = F.pmod(
        F.xxhash64("row", "table"),
        F.when(is_settled, n_settled_slices).otherwise(n_pending_slices),
    )
    return lookup(entries, top_keys, _BUCKET, weight="n_settled").withColumns(
        {
            "slice": F.when(is_settled, n_pending_slices).otherwise(0) + slice_offset,
            "n_partners": n_pending_slices
            + F.when(is_settled, 0).otherwise(n_settled_slices),
        }
    )


def _build_tiles(distinct_df: DataFrame) -> DataFrame:
    """Return one row per pair of slices (low, high) to compare, with the members of both.

    Each member includes only its keys from earlier hash tables.
    """
    tile_entries = (
        _slice_buckets(_candidate_bucket_entries(distinct_df))
        .filter("n_partners > 0")
        .join(
            distinct_df.select("row", "node", "weight", "keys", "embedding").hint(
                "merge"
            ),
            "row",
        )
        .withColumn("keys", F.slice("keys", 1, F.col("table")))
        .withColumn("partner", F.expr("explode(sequence(0, n_partners - 1))"))
        .withColumns(
            {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
        )
    )
    member = F.struct("row", "node", "weight", "slice", "keys", "embedding")
    return (
        repartition_by_keys(tile_entries, *_BUCKET, "low", "high")
        .groupBy(*_BUCKET, "low", "high")
        .agg(F.collect_list(member).alias("members"))
        .select("table", "low", "high", "members")
    )


def _compare_tile_batches(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        tile_key_cols = (batch[name].to_pylist() for name in ("table", "low", "high"))
        results = [
            _compare_tile(members.values, *tile_key, min_cosine)
            for members, *tile_key in zip(batch["members"], *tile_key_cols)
        ]
        yield pa.record_batch(
            list(np.hstack(results)), names=["row", "n_links", "node", "other"]
        )


def _compare_tile(
    members: pa.StructArray, table_index: int, low: int, high: int, min_cosine: float
) -> np.ndarray:
    """Return row, n_links, node and local component root for each member linked in this tile.

    Each pair is counted only in the first hash table where its keys collide.
    """
    *scalar_fields, keys, vectors = members.flatten()
    row_ids, nodes, weights, slices = (field.to_numpy() for field in scalar_fields)
    earlier_keys = keys.flatten().to_numpy().reshape(len(row_ids), table_index)
    unit_vecs, low_idx, high_idx = _to_unit_vectors(vectors), *(
        np.flatnonzero(slices == s) for s in (low, high)
    )
    is_similar = unit_vecs[low_idx] @ unit_vecs[high_idx].T >= min_cosine
    left, right = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    left, right = low_idx[left], high_idx[right]
    is_new = np.empty(len(left), bool)
    for start in range(0, len(left), _PAIRS_AT_ONCE):
        chunk = slice(start, start + _PAIRS_AT_ONCE)
        is_new[chunk] = (earlier_keys[left[chunk]] != earlier_keys[right[chunk]]).all(
            axis=1
        )
    left, right = left[is_new], right[is_new]
    n_links = np.zeros_like(row_ids)
    np.add.at(
        n_links, np.concatenate([left, right]), weights[np.concatenate([right, left])]
    )
    roots = find_local_roots(len(row_ids), left, right)
    return np.stack([row_ids, n_links, nodes, nodes[roots]])[:, n_links > 0]
