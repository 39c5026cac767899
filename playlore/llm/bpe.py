"""Byte-level BPE encoding and decoding using sentencepiece, with token ids matching tiktoken."""

import base64
import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import filterfalse, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.llm.batches import iter_bounded_slices, flatten_string_bytes
from playlore.llm.documents import sanitize_text, with_struct_fields
from playlore.llm.piece_model import serialize_model, to_pieces, to_token

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern for the RANK_FILE vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHE_BYTES = 64 << 20
_ENTRY_BYTES = 130


@dataclass(frozen=True)
class Tokenizer:
    model: bytes  # a serialised sentencepiece model
    too_new: frozenset[
        str
    ]  # letters and numbers missing from tiktoken's Unicode version

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Self:
        return cls(serialize_model(ranks), _get_unsupported_characters())

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a rank file, defaulting to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column, without special tokens. Null or empty text gives an empty array.

    Rows are encoded independently and without truncation, so duplicate rows get identical ids.
    Other columns may be null.
    """
    encode_udf = _make_codec_udf(
        tokenizer, Codec.encode_all, pc.binary_length, "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text()))


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add an ``n_tokens`` column with the number of ids that ``encode`` would produce."""
    count_udf = _make_codec_udf(tokenizer, Codec.count_all, pc.binary_length, "long")
    return docs.withColumn("n_tokens", count_udf(sanitize_text()))


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The bytes may be invalid UTF-8. A null array, or one with a null or unknown id, decodes to null.
    """
    decode_udf = _make_codec_udf(
        tokenizer, Codec.decode_all, pc.list_value_length, "binary"
    )
    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_packed(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, so training files can be verified as lossless.

    Adds ``packed_ids``, the ids from ``encode`` as little-endian 32-bit integers, and ``decoded``,
    the round-tripped bytes.
    """
    return_type = "packed_ids binary, decoded binary"
    round_trip_udf = _make_codec_udf(
        tokenizer, Codec.round_trip_all, pc.binary_length, return_type
    )
    return with_struct_fields(docs, round_trip_udf(sanitize_text()))


class Codec:
    """A loaded tokenizer that caches token ids by word."""

    def __init__(self, tokenizer: Tokenizer):
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.model
        )
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._masks = dict.fromkeys(map(ord, tokenizer.too_new), "\ufffd")
        first_unsupported = min(tokenizer.too_new, default="\U0010ffff")
        self._may_be_new = re.compile(f"[{first_unsupported}-\U0010ffff]")
        self._packed_ids: dict[str, bytes] = {}
        self._cached_bytes = 0
        self._tokens: pa.Array | None = None

    def encode_all(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = _split_into_words(texts)
        words = words.dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._cached_bytes > _CACHE_BYTES:
            self._packed_ids, self._cached_bytes = {}, 0
        self._learn(list(filterfalse(self._packed_ids.__contains__, unique_words)))
        packed = list(map(self._packed_ids.get, unique_words))
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )
        ids = ids.take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def count_all(self, texts: pa.Array) -> pa.Array:
        return pc.list_value_length(self.encode_all(texts)).cast(pa.int64())

    def round_trip_all(self, texts: pa.Array) -> pa.Array:
        id_lists = self.encode_all(texts)
        packed = (ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists)
        columns = [pa.array(packed, pa.binary()), self.decode_all(id_lists)]
        return pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        if self._tokens is None:
            self._tokens = pa.array(
                map(self._token, range(self._processor.unk_id())), pa.binary()
            )
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        tokens = pa.ListArray.from_arrays(
            np.cumulative_sum(lengths, include_initial=True),
            self._tokens.take(pc.if_else(in_vocab, ids, None)),
            mask=id_lists.is_null(),
        )
        return pc.binary_join(tokens, b"")

    def _learn(self, words: list[str]) -> None:
        """Pre-tokenize words, encode the pre-tokens with sentencepiece and cache the ids."""
        if not words:
            return
        may_need_masking = self._may_be_new.search("".join(words))
        pre_tokenize = self._split_masked if may_need_masking else self._pattern.findall
        pre_tokens = pa.array(map(pre_tokenize, words), pa.list_(pa.string()))
        pieces = to_pieces(pre_tokens.values)
        ids = pa.array(
            self._processor.encode(pieces, num_threads=1), pa.list_(pa.int32())
        )
        packed = ids.values.to_numpy().tobytes()
        offsets = 4 * ids.offsets.take(pre_tokens.offsets).to_numpy().astype(np.int64)
        self._packed_ids.update(
            zip(words, (packed[a:b] for a, b in pairwise(offsets.tolist())))
        )
        self._cached_bytes += (
            _ENTRY_BYTES * len(words) + pre_tokens.nbytes + len(packed)
        )

    def _split_masked(self, text: str) -> list[str]:
        matches = self._pattern.finditer(text.translate(self._masks))
        return [text[match.start() : match.end()] for match in matches]

    def _token(self, token_id: int) -> bytes | None:
        is_unused = self._processor.is_control(token_id)
        return None if is_unused else to_token(self._processor.id_to_piece(token_id))


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no ``SPLIT_PATTERN`` match or lookahead crosses.

    This lets each distinct word be encoded once, independently. Boundaries are detected on raw
    bytes: before a space that follows a visible one- or two-byte character, and before a comma or
    full stop that follows an ASCII letter. Returns the words and the texts' offsets into them.
    """
    data, offsets = flatten_string_bytes(texts)
    ends_visible = (data > 0x20) & (data < 0x7F)
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_punct = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ends_visible[:-1] & (data[1:] == ord(" ")) | is_letter[:-1] & is_punct[1:]
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, offsets)


def _make_codec_udf(
    tokenizer: Tokenizer,
    method: Callable[[Codec, pa.Array], pa.Array],
    size_func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column | str], Column]:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(tokenizer)
        for values in batches:
            for row_slice in iter_bounded_slices(size_func(values)):
                yield method(codec, values[row_slice])

    return F.arrow_udf(apply, return_type).asNondeterministic()


def _get_unsupported_characters() -> frozenset[str]:
    """Return the letters and numbers that tiktoken treats as symbols.

    These exist because ``regex`` supports a newer Unicode version than tiktoken.
    """
    pattern = r"[\p{L}\p{N}]+"
    characters = "".join(regex.findall(pattern, "".join(map(chr, range(0x110000)))))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(characters) - set(
        bytes(probe.encode_ordinary(" ".join(characters))).decode()
    )
