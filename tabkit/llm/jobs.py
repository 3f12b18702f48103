"""Job entry points that run each operator on the corpus tables in a directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.functions.draws import DEFAULT_SEED
from tabkit.llm import quality
from tabkit.llm.chat import ChatTemplate, format_chats
from tabkit.llm.corpus import held_out, repartition_if_needed, read_corpus_table
from tabkit.llm.embedding_dedup import find_embedding_duplicates
from tabkit.llm.exact_dedup import find_exact_duplicates
from tabkit.llm.language import detect_language, learn_dictionaries
from tabkit.llm.line_dedup import drop_common_lines
from tabkit.llm.mixing import mix_sources
from tabkit.llm.segmentation import sample_segmentations
from tabkit.llm.simhash import find_near_duplicates
from tabkit.llm.token_shards import read_documents, write_token_shards
from tabkit.llm.vocabularies import resolve_tokenizer_path
from tabkit.sources.output import Output

__all__ = [
    "chat_texts",
    "embedding_dedup",
    "exact_dedup",
    "language_id",
    "line_dedup",
    "piece_samples",
    "quality_ranking",
    "simhash_dedup",
    "source_mixture",
    "token_files",
]

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and pick one per group to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def simhash_dedup(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Give each document its SimHash and the smallest id among its near copies."""
    docs = repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))
    return find_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )


def line_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_docs: int = 10,
    min_chars: int = 1,
) -> DataFrame:
    """Return each document's count of removed boilerplate lines and a digest of its cleaned text.

    If `output_dir` is set, also write the cleaned texts to the `cleaned` table.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned_df = drop_common_lines(docs, min_docs=min_docs, min_chars=min_chars)
    if output_dir:
        cleaned_df = Output(spark, output_dir).write_table("cleaned", cleaned_df)
    return cleaned_df.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def chat_texts(
    spark: SparkSession, data_dir: str, *, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate the chat_events table into conversations and render them with loss masks."""
    return format_chats(read_corpus_table(spark, data_dir, "chat_events"), template)


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: Sequence[str] = (),
    weights: Sequence[float] = (),
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a shuffled mixture of `sources` with the given `weights`, measured in characters.

    If these are omitted, each source is weighted by its size to the power of 1 / `temperature`,
    which upsamples small sources relative to their share of the corpus.
    """
    if len(sources) != len(weights):
        raise InputError(f"there are {len(sources)} sources but {len(weights)} weights")
    docs = read_corpus_table(spark, data_dir, "documents")
    source_weights = dict(zip(sources, weights))
    mixture = mix_sources(
        docs, source_weights or None, temperature=temperature, epochs=epochs, seed=seed
    )
    return mixture.select("document.*", *mixture.drop("document").columns)


def embedding_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    min_cosine: float = 0.98,
    recall: float = 0.999,
    sample_rows: int = 4096,
) -> DataFrame:
    """Group each label's near-duplicate embeddings by cosine similarity, and pick one to keep."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_embedding_duplicates(
        embeddings, min_cosine=min_cosine, recall=recall, sample_rows=sample_rows
    )


def language_id(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_docs: int = 1000,
    min_margin: float = 0.02,
) -> DataFrame:
    """Train on the documents that are not held out, then predict every document's language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    dictionaries = learn_dictionaries(docs.filter(~held_out()), sample_docs=sample_docs)
    prediction = detect_language(F.col("text"), dictionaries, min_margin=min_margin)
    predictions = repartition_if_needed(docs).select(
        "doc_id", prediction.alias("verdict")
    )
    return predictions.select("doc_id", held_out().alias("held_out"), "verdict.*")


def quality_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_docs: int = 5000,
    drop_share: float | None = None,
    threshold: float = 0.3,
) -> DataFrame:
    """Train a quality ranker on the labels that are not held out, then score every document.

    The lowest-ranked `drop_share` of documents score below `threshold`. By default, `drop_share`
    is the fraction that best matches the training labels.
    """
    docs = repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    ranker = quality.fit_ranker(
        docs, quality.sample_preference_pairs(labels, sample_docs=sample_docs)
    )
    strengths = quality.document_strengths(docs, ranker)
    if drop_share is None:
        cutoff = quality.best_quantile_cut(strengths, labels)
    else:
        (cutoff,) = quality.strength_quantiles(strengths, [drop_share]).tolist()
    scores = quality.quality_scores(strengths, cutoff, threshold=threshold)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token shards, then read them back and return each document's location and checksum.

    `tokenizer_path` defaults to the word-level tokenizer in TOKENIZER_DIR.
    """
    tokens_dir = Output.of_job(spark, "token_files", output_dir).path("tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_path or resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_shards(docs, tokens_dir, tokenizer_path, end_id=end_id)
    return (
        read_documents(spark, tokens_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def piece_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample several segmentations per document and check that each decodes to the original text.

    `model_path` defaults to the SentencePiece model in TOKENIZER_DIR.
    """
    docs = repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))
    model_path = model_path or resolve_tokenizer_path(PIECE_MODEL)
    return sample_segmentations(
        docs, model_path, samples=samples, alpha=alpha, seed=seed
    )
