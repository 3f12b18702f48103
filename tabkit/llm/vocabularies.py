"""Load tokenizer files and encode text with the `tokenizers` library."""

import os
import string
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabkit.errors import InputError, SizeLimitExceededError
from tabkit.llm.corpus import WHITE_SPACE
from tabkit.llm.tasks import dictionary_encode_segments, concat_segments
from tabkit.operators.lookup import BROADCAST_BYTES
from tabkit.sources.files import FileSystemClient

# Limits for each encoder's word cache: entry count (about 130 bytes each) and word length.
MAX_CACHED_WORDS = 690_000
MAX_CACHED_WORD_BYTES = 32

TOKEN_TYPE = np.dtype("<u4")

_TEXTS_AT_ONCE, _WORDS_AT_ONCE = 64, 128
_SEPARATOR = b" ` "
_NORMALIZATION_TABLE = bytes.maketrans(
    WHITE_SPACE.encode(), b" " * len(WHITE_SPACE)
).lower()
# UTF-8 lead bytes of the combining accents, U+0300 to U+036F.
_ACCENT_LEAD_BYTES = [b"\xcc", b"\xcd"]
_SPACE, _LETTER, _PUNCTUATION = 1, 2, 3
_BYTE_CLASS_TABLE = bytes(
    (c == " ") * _SPACE
    + (c in string.ascii_letters) * _LETTER
    + (c in string.punctuation) * _PUNCTUATION
    for c in map(chr, range(256))
)
_PROBE_TEXT = (
    f"Of the{WHITE_SPACE}{string.ascii_letters} it's 42 "
    + " ".join(f"One{char}two{char}{char}" for char in string.punctuation + WHITE_SPACE)
).encode()


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a file name against the TOKENIZER_DIR environment variable."""
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        raise InputError(f"give the path of {name}, or set TOKENIZER_DIR to its folder")
    return f"{folder}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path or URL, raising if it is too large to broadcast."""
    content = (
        FileSystemClient(spark).read(path) if "://" in path else Path(path).read_bytes()
    )
    if len(content) > BROADCAST_BYTES:
        raise SizeLimitExceededError(
            f"{path} has more than the {BROADCAST_BYTES} bytes that tasks may be sent"
        )
    return content


class TextEncoder:
    """Encodes UTF-8 texts as packed TOKEN_TYPE ids, without adding special tokens.

    Some tokenizers ignore case, drop whitespace and split on punctuation. For these, a text's ids
    are the concatenation of its words' ids, so only uncached words need encoding. A probe text
    detects this behavior; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._delicate = [
            token.content.encode().translate(_NORMALIZATION_TABLE)
            for token in added_tokens
        ]
        self._delicate += _ACCENT_LEAD_BYTES
        self._known: dict[bytes, bytes] = {}
        (self._separator_ids,) = self._encode_whole([_SEPARATOR])
        probe_ids = self._encode_by_words([_PROBE_TEXT.translate(_NORMALIZATION_TABLE)])
        self.by_words = probe_ids == self._encode_whole([_PROBE_TEXT])

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        if not self.by_words:
            return self._encode_whole(texts)
        normalized = [text.translate(_NORMALIZATION_TABLE) for text in texts]
        encoded = self._encode_by_words(normalized)
        # The tokenizer matches added tokens and composes combining accents before lowercasing,
        # so texts containing either are re-encoded from the original.
        for i, text in enumerate(normalized):
            if any(marker in text for marker in self._delicate):
                (encoded[i],) = self._encode_whole([texts[i]])
        return encoded

    def _encode_by_words(self, normalized: Sequence[bytes]) -> list[bytes]:
        data = b" ".join([b"", *normalized, b""])
        byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
        boundaries = byte_classes == _SPACE
        boundaries[1:] |= (byte_classes[:-1] == _LETTER) & (
            byte_classes[1:] == _PUNCTUATION
        )
        boundaries = np.flatnonzero(boundaries)
        words = dictionary_encode_segments(data, boundaries)
        ids = pa.array(self._word_ids(words.dictionary), pa.large_binary()).take(
            words.indices
        )
        text_offsets = boundaries.searchsorted(
            np.cumsum([0, *(len(text) + 1 for text in normalized)])
        )
        return concat_segments(ids, text_offsets).to_pylist()

    def _word_ids(self, distinct_words: pa.Array) -> list[bytes]:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, words))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        for i, encoded in zip(
            cache_misses, self._encode_new([words[i] for i in cache_misses])
        ):
            ids[i] = encoded
            # Frequent words appear early, so a full cache needs no eviction.
            if (
                len(self._known) < MAX_CACHED_WORDS
                and len(words[i]) <= MAX_CACHED_WORD_BYTES
            ):
                self._known[words[i]] = encoded
        return ids

    def _encode_new(self, words: Sequence[bytes]) -> Iterator[bytes]:
        """Encode each batch of words as one joined text, then split on the separator's ids."""
        for batch in batched(words, _WORDS_AT_ONCE):
            (joined,) = self._encode_whole([_SEPARATOR.join(batch)])
            parts = joined.split(self._separator_ids) if self._separator_ids else []
            is_aligned = all(
                size % TOKEN_TYPE.itemsize == 0 for size in set(map(len, parts))
            )
            yield from (
                parts
                if is_aligned and len(parts) == len(batch)
                else self._encode_whole(batch)
            )

    def _encode_whole(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = (text.decode(errors="replace") for text in texts)
        return [
            np.array(encoding.ids, TOKEN_TYPE).tobytes()
            for batch in batched(decoded, _TEXTS_AT_ONCE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
