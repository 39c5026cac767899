"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) of a block of words."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

_SENTINEL = "\0"


def duplicate_spans(
    words: Sequence[bytes], references: Iterable[Sequence[bytes]], min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the spans [start, end) of ``words`` that repeat ``min_words`` or more earlier words.

    A match can start in the references or earlier in the block itself. The block is parsed left to
    right into longest previous factors; a word with no sufficiently long match is a literal.
    Greedy parsing can split a duplicate, so the windows crossing each factor's end are also
    checked, and the rightmost duplicate window extends the span. Spans may therefore overlap.
    """
    # Encode each word as one character so that string search can match word sequences. Words absent
    # from the block cannot match, so they all map to the sentinel that also separates references.
    alphabet = {word: chr(code_point) for code_point, word in enumerate(set(words), 1)}
    blocks = (
        "".join(map(alphabet.get, block, repeat(_SENTINEL)))
        for block in (*references, words)
    )
    text = _SENTINEL.join(blocks)
    first_seen = _index(text, min_words)

    def find_first_occurrence(pos: int) -> int:
        return first_seen.get(text[pos : pos + min_words], pos)

    pos = block_start = len(text) - len(words)
    while pos + min_words <= len(text):
        match_pos = find_first_occurrence(pos)
        if match_pos == pos:
            pos += 1
            continue
        end = pos + _longest_factor_length(text, match_pos, pos, min_words)
        window_starts = range(end - 1, end - min_words, -1)
        duplicate_starts = (
            start for start in window_starts if find_first_occurrence(start) < start
        )
        yield pos - block_start, next(
            duplicate_starts, end - min_words
        ) + min_words - block_start
        pos = end


def _index(text: str, width: int) -> dict[str, int]:
    """Map each window that contains no sentinel to the offset of its first occurrence."""
    segments = re.finditer(f"[^{_SENTINEL}]{{{width},}}", text)
    starts = [
        pos
        for segment in segments
        for pos in range(segment.start(), segment.end() - width + 1)
    ]
    return {text[pos : pos + width]: pos for pos in reversed(starts)}


def _longest_factor_length(text: str, match_pos: int, pos: int, length: int) -> int:
    """Return the length of the longest substring at ``pos`` that also starts at an earlier offset.

    ``match_pos`` must be the first occurrence of its first ``length`` characters.
    """
    while match_pos != pos:
        step = 1
        while step:
            lookahead = text[pos + length : pos + length + step]
            if lookahead and text.startswith(lookahead, match_pos + length):
                length, step = length + len(lookahead), step * 2
            else:
                step //= 2
        if pos + length == len(text):
            break
        match_pos = text.find(text[pos : pos + length + 1], match_pos + 1)
    return length
