"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built by concatenating its most frequent
words. A text's words are compressed with every dictionary, and the language with the smallest
output is predicted.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.functions.draws import DEFAULT_SEED, uniform
from tabkit.llm.samples import bounded_stratified_sample
from tabkit.runtime import collect_at_most, repartition_by_keys

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Compress long texts in chunks, or matches within the text would outweigh dictionary matches.
_PIECE_BYTES = 2048
# The compressor does not search the last bytes of a chunk or dictionary for matches, so both are
# padded with bytes that never match.
_PIECE_END = bytes(range(8))
_DICTIONARY_END = bytes(range(8, 16))
# Truncate dictionary entries to this size, since scripts without spaces produce long "words".
_ENTRY_BYTES = 256
_NON_LETTERS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def learn_dictionaries(
    labelled_df: DataFrame,
    *,
    sample_docs: int = 1000,
    dictionary_bytes: int = 128 << 10,
    seed: int = DEFAULT_SEED,
) -> dict[str, bytes]:
    """Build a dictionary for each language from up to `sample_docs` distinct (text, lang) rows.

    Words are ranked by document frequency, with the most frequent placed last, where matches are
    cheapest to encode. A word more than twice as frequent in another language is treated as a
    quotation and excluded. Rows with a null lang or no letters are ignored, and duplicate texts
    count once. Raises an error if there are more than MAX_LANGUAGES languages.
    """

    @F.arrow_udf("array<binary>")
    def extract_words(texts: pa.Array) -> pa.Array:
        word_lists = (
            [word[:_ENTRY_BYTES] for word in _distinct_words(text)]
            for text in _decode_texts(texts)
        )
        return pa.array(word_lists, pa.list_(pa.binary()))

    valid_df = labelled_df.select("text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample = bounded_stratified_sample(
        valid_df, "lang", sample_docs, uniform("language", seed, "text")
    )
    lang_window = Window.partitionBy("lang")
    frequency_window = lang_window.orderBy(F.desc("count"), F.xxhash64("word"), "word")
    ranked_words = (
        repartition_by_keys(sample, "text")
        .select(
            "lang", F.explode(extract_words(F.col("text").cast("binary"))).alias("word")
        )
        .groupBy("lang", "word")
        .count()
        # Discount one occurrence so a chance hit in a small sample cannot exclude a word elsewhere.
        .withColumn("total", F.sum("count").over(lang_window))
        .withColumn(
            "rival",
            F.max(F.expr("(count - 1) / total")).over(Window.partitionBy("word")),
        )
        .filter("2 * count / total >= rival")
        .withColumn("end", F.sum(F.length("word") + 1).over(frequency_window))
        .filter(F.col("end") <= dictionary_bytes)
    )
    words = F.sort_array(F.collect_list(F.struct("end", "word")), asc=False)["word"]
    rows = collect_at_most(ranked_words.groupBy("lang").agg(words), MAX_LANGUAGES)
    return {
        lang: b" ".join([b"", *words, _DICTIONARY_END]) for lang, words in sorted(rows)
    }


def detect_language(
    text: Column, dictionaries: Mapping[str, bytes], *, min_margin: float = 0.02
) -> Column:
    """Return a struct column of lang_pred, score and rejected, computed without a shuffle.

    The score is a margin from 0 to 1: the relative reduction in compressed size of the best
    language over the runner-up, or over a no-dictionary baseline if there is only one language.
    Texts scoring below `min_margin` are rejected, but lang_pred still holds the best language.
    Ties are broken alphabetically.

    Each distinct word counts once, regardless of text length. Texts that are null or have no
    letters are labelled `und`, score 0 and are rejected. If `dictionaries` is empty, all texts are
    `und`, but those containing a letter are not rejected, as there is nothing to score against.
    """
    languages = sorted(dictionaries)

    def predict(
        text: str, compressors: list[zstandard.ZstdCompressor]
    ) -> tuple[str, float, bool]:
        has_letter = regex.search(r"\p{L}", text) is not None
        if not (has_letter and languages):
            return UNDETERMINED, 0.0, not has_letter
        words = b" ".join([b"", *_distinct_words(text), b""])
        chunks = [
            words[start : start + _PIECE_BYTES] + _PIECE_END
            for start in range(0, len(words), _PIECE_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors
        ]
        best_idx = min(range(len(languages)), key=sizes.__getitem__)
        margin = max(1 - sizes.pop(best_idx) / min(sizes), 0.0)
        return languages[best_idx], margin, margin < min_margin

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_build_compressor(dictionaries[lang]) for lang in languages]
        if len(languages) == 1:
            compressors.append(_build_compressor(_DICTIONARY_END))
        for texts in batches:
            yield pa.array(
                (predict(text, compressors) for text in _decode_texts(texts)),
                _PREDICTION_TYPE,
            )

    # Mark the UDF nondeterministic so the optimiser does not copy it into every downstream filter.
    return predict_batches.asNondeterministic()(text.cast("binary"))


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return ((text.as_py() or b"").decode(errors="replace") for text in texts)


def _distinct_words(text: str) -> dict[bytes, None]:
    """Return the distinct lowercased words in order, splitting on ASCII non-letter characters."""
    return dict.fromkeys(
        text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Setting a target length makes the fast strategy leave literals uncompressed. Entropy-coding
    # them would shrink the output equally for every language and obscure each dictionary's effect.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=5,
        hash_log=17,
        window_log=(len(content) + 2 * _PIECE_BYTES).bit_length(),
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary)
