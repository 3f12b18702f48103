"""Language-independent surface features of text."""

import math
import operator
import string
from collections import Counter

import numpy as np
import zstandard

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_feeds": b"\n",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_~",
    "separators": b"|/\\",
    "brackets": b"<>[]{}()",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(range(256), list(chars)) for chars in _BYTE_CLASSES.values()], float
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

FEATURES = (
    *_BYTE_CLASSES,
    "log_bytes",
    "log_word_length",
    "log_line_length",
    "compressed_share",
    "distinct_words",
    "commonest_word",
    "words_said_again",
    "plain_words",
    "distinct_lines",
    "finished_lines",
)


def extract_text_features(text: bytes) -> np.ndarray | None:
    """Return FEATURES for the full text, or None if it is blank. Non-log features are ratios."""
    words = text.split()
    if not words:
        return None
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    word_counts = Counter(words)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    text_stats = [
        math.log(len(text)),
        math.log(len(text) / len(words)),
        math.log(len(text) / len(lines)),
        min(len(zstandard.compress(text, 1)) / len(text), 1.0),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        sum(map(bytes.isalpha, words)) / len(words),
        len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    ]
    return np.concatenate([_BYTE_CLASS_MASKS @ byte_counts / len(text), text_stats])
