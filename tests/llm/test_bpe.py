"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playlore.llm import bpe
from playlore.llm.bpe import (
    Codec,
    Tokenizer,
    count_tokens,
    decode,
    encode,
    encode_packed,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
CHARACTERS = " \n\t\xa0\u3000\x1c\x85a1éж.,'\u2581\u2820\0"
FRAGMENTS = (*CHARACTERS, "  ", "'s", "'ll", "the", "<unk>", "<|endoftext|>")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def codec(tokenizer):
    return Codec(tokenizer)


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "expected", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_token_ids_match_tiktoken(codec, expected_ids, texts):
    ids = codec.encode_all(pa.array(["sliced off", *texts])[1:])
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode_all(ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_across_unicode_versions(codec, expected_ids):
    codepoints = (
        codepoint for codepoint in range(0x34000) if not 0xD800 <= codepoint < 0xE000
    )
    text = " ".join(f"{chr(codepoint)}'s" for codepoint in codepoints)
    assert codec.encode_all(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_full_cache_does_not_affect_token_ids(tokenizer, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 1000)
    codec = Codec(tokenizer)
    for text in (generate_text(1, 200), generate_text(2, 200), generate_text(1, 200)):
        assert codec.encode_all(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_round_trip_on_edge_case_rows(spark, tokenizer, expected_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 400_000)),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, rows), "token_ids", "decoded", "n_tokens"
    )
    result = count_tokens(decode(encode(docs, tokenizer), tokenizer), tokenizer)
    assert_conflicting_columns_preserved(result)
    actual = result.toArrow().to_pylist()
    assert len(actual) == len(rows)
    for row in actual:
        assert row["token_ids"] == expected_ids(row["text"] or "")
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["decoded"] == (row["text"] or "").encode()
    assert encode(docs.limit(0), tokenizer).collect() == []


def test_packed_ids_on_edge_case_rows(spark, tokenizer, expected_ids):
    result = encode_packed(documents(spark, EDGE_CASE_TEXTS), tokenizer)
    assert collect_by_doc_id(result, "packed_ids", "decoded") == [
        (
            b"".join(n.to_bytes(4, "little") for n in expected_ids(text or "")),
            (text or "").encode(),
        )
        for text in EDGE_CASE_TEXTS
    ]


def test_unknown_ids_decode_to_null_and_partial_utf8_to_raw_bytes(spark):
    tokenizer = Tokenizer.from_ranks(BYTE_VOCAB | {b"ab": 258})
    id_lists = [[258, 0xC3], [], None, [97, None], [-1], [256], [259]]
    df = create_dataframe(
        spark, "doc_id long, token_ids array<int>", list(enumerate(id_lists))
    )
    assert collect_by_doc_id(decode(df, tokenizer), "decoded") == [
        b"ab\xc3",
        b"",
        *[None] * 5,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="each byte"):
        Tokenizer.from_ranks({b"a": 0})
