"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. All stages except the last return
input rows and preserve the input schema, regardless of column names. All accept empty input.

    python corpus_pipeline.py run --input FOLDER --output FOLDER
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.cli import main
from tabkit.llm.corpus import (
    filter_kept_documents,
    held_out,
    repartition_if_needed,
    read_corpus_table,
)
from tabkit.llm.exact_dedup import find_exact_duplicates
from tabkit.llm.jobs import PIECE_MODEL
from tabkit.llm.language import detect_language, learn_dictionaries
from tabkit.llm.mixing import mix_sources
from tabkit.llm.segmentation import sample_segmentations
from tabkit.llm.simhash import find_near_duplicates
from tabkit.llm.vocabularies import resolve_tokenizer_path
from tabkit.sources.output import Output


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between two languages.

    The filter depends only on the full text, so nulls in other columns and duplicate rows do not
    affect it.
    """
    detection = detect_language(
        F.col("text"), learn_dictionaries(docs.filter(~held_out()))
    )
    return repartition_if_needed(docs).filter(~detection["rejected"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that are equal but for white space keep the longest, then the smallest id.

    Null counts as empty. Of repeated rows one stays, and rows without an id always stay.
    """
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of texts that SimHash links.

    Null counts as empty. Of repeated rows one stays, and rows without an id always stay.
    """
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words=3, max_distance=2)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and shuffle documents, weighting each source by the root of its size.

    Upsampled copies keep their doc_id. A null source forms its own group, and null texts do not
    count towards source size.
    """
    return mix_sources(docs).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations per row and decode each as a round-trip check.

    Null or empty text yields one segmentation with no token ids. Copies of a document get the same
    segmentations.
    """
    return sample_segmentations(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mixture", mix),
    ("piece_samples", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run STAGES on the `documents` table and return the final stage's output.

    Each stage's output is written to a Parquet table named after it, which the next stage reads.
    """
    output = Output.of_job(spark, "corpus_pipeline", output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write_table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
