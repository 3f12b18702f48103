"""SentencePiece encoding and decoding, with sampled segmentations for subword regularisation."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.functions.draws import DEFAULT_SEED, random_bits
from tabkit.llm.corpus import select_id_and_text, row_key
from tabkit.llm.gumbel_search import sample_top_k
from tabkit.llm.piece_lattice import Lattice, PieceVocabulary
from tabkit.llm.tasks import bounded_batches, cache_per_worker
from tabkit.llm.vocabularies import read_vocabulary

TEXT_BYTES_AT_ONCE = 512 << 10

_RESULT = (
    "doc_id long, sample_no int, ids array<int>, log_prob double, log_inclusion double, "
    "round_trip boolean"
)


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    *,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample `samples` distinct segmentations of the full text for each row (doc_id, text).

    Sampling is without replacement and proportional to probability ** `alpha`; 0 makes it uniform.
    Returns one row per sample: doc_id, sample_no (zero-based sampling order), ids, log_prob (log
    probability in a single draw), log_inclusion (log inclusion probability) and round_trip
    (whether the ids decode to the original text). Weighting the samples by
    exp(log_prob - log_inclusion) gives unbiased estimates of means over all segmentations.

    Randomness depends only on the seed and row key, and no shuffle is needed. Texts with fewer
    segmentations return all of them; null or empty texts return one with no ids. Texts are never
    truncated, so a task needs about 100 times the memory of its longest text. Duplicate rows get
    identical samples, and rows with a null id are keyed by their text. Empty input returns no rows.
    """
    if samples < 1 or not 0 <= alpha < np.inf:
        raise InputError("samples must be positive, and alpha finite and not negative")
    seeds = [
        random_bits(f"segmentation {n}", seed, *row_key()) for n in range(samples + 1)
    ]
    seeded_df = select_id_and_text(docs).select(
        "doc_id", F.col("text").cast("binary"), F.array(*seeds).alias("seeds")
    )
    get_vocabulary = _broadcast_vocabulary(docs.sparkSession, model_path)
    return seeded_df.mapInArrow(
        partial(_sample_batches, pieces=get_vocabulary, alpha=alpha), _RESULT
    )


def decode_piece_ids(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """Decode an array of piece ids to text. Returns null if the array or any id is null."""
    get_vocabulary = _broadcast_vocabulary(spark, model_path)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return get_vocabulary().decode(id_lists).cast(pa.binary())

    return decode(ids).cast("string")


def _broadcast_vocabulary(
    spark: SparkSession, model_path: str
) -> Callable[[], PieceVocabulary]:
    return cache_per_worker(spark, PieceVocabulary, read_vocabulary(spark, model_path))


def _sample_batches(
    batches: Iterable[pa.RecordBatch],
    pieces: Callable[[], PieceVocabulary],
    alpha: float,
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "text", TEXT_BYTES_AT_ONCE):
        lattice = Lattice(pieces(), batch["text"].to_pylist(), alpha)
        search_seeds, *path_seeds = (
            batch["seeds"].flatten().to_numpy().reshape(len(batch), -1).T
        )
        paths_per_row = zip(*map(lattice.random_paths, path_seeds))
        samples = [
            (row_index, sample_no, *sample)
            for row_index, search_seed in enumerate(search_seeds.tolist())
            for sample_no, sample in enumerate(
                sample_top_k(lattice, next(paths_per_row), search_seed)
            )
        ]
        row_indices, sample_numbers, ids, log_probs, log_inclusions = map(
            list, zip(*samples)
        )
        ids = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, ids)]), np.concatenate(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "sample_no": pa.array(sample_numbers, pa.int32()),
                "ids": ids,
                "log_prob": log_probs,
                "log_inclusion": log_inclusions,
                "round_trip": pc.equal(
                    pieces().decode(ids), batch["text"].take(row_indices)
                ),
            }
        )
