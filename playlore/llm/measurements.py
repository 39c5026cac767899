"""Count-based metrics for assessing text quality.

Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from playlore.llm.batches import map_texts

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_ASCII = bytes(range(128))
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"')”»。！？")


class TextMetrics(NamedTuple):
    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters among #*$%&|<>
    n_dup_lines: int  # lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a trigram that occurs more than once
    n_distinct_words: int
    n_lines: int
    n_sentence_lines: int  # lines that end in terminal punctuation
    n_letters: int
    n_capitals: int
    n_digits: int  # ASCII digits only
    n_exclamations: int
    n_undecodable: int  # Unicode replacement characters (U+FFFD)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct column of ``TextMetrics`` fields. The text must not be null."""
    return map_texts(
        text, measure, ", ".join(f"{name} long" for name in TextMetrics._fields)
    )


def measure(text: str) -> TextMetrics:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256).tolist()
    non_ascii = data.translate(None, _ASCII).decode()
    ascii_capitals = sum(byte_counts[ord("A") : ord("Z") + 1])
    ascii_letters = ascii_capitals + sum(byte_counts[ord("a") : ord("z") + 1])
    return TextMetrics(
        n_words=len(words),
        word_chars=len(text) - sum(byte_counts[byte] for byte in _SPACES),
        n_symbols=sum(byte_counts[byte] for byte in _SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_distinct_words=len(set(words)),
        n_lines=len(lines),
        n_sentence_lines=sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines),
        n_letters=ascii_letters + sum(map(str.isalpha, non_ascii)),
        n_capitals=ascii_capitals + sum(map(str.isupper, non_ascii)),
        n_digits=sum(byte_counts[ord("0") : ord("9") + 1]),
        n_exclamations=byte_counts[ord("!")],
        n_undecodable=non_ascii.count("\ufffd"),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
