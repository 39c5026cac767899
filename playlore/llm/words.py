"""Hash words (split on ASCII whitespace) and sliding windows of words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd number with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes in input order, and the word count of each text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    vocab = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return hashes[words.indices.to_numpy()], np.bincount(
        text_indices, minlength=len(texts)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every full sliding window of ``width`` words."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, width):
        windows *= HASH_MULTIPLIER
        windows += hashes[offset : offset + num_windows]
    return windows
