"""Tests for the named queries on exported tables and for each corpus pipeline stage."""

import base64
import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from playlore.llm import queries, sql
from playlore.llm.bpe import Codec, Tokenizer
from playlore.llm.pii_parsers import Scanner
from playlore.llm.steps import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_row_counts,
    get_test_data_folder,
    write_parquet_file,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder():
    return get_test_data_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def labels(folder):
    rows = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in rows}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", [queries.jaccard_groups, queries.repeated_passages])
def test_deduplication_matches_reference_sql(spark, query):
    folder = get_test_data_folder("sf0.001")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(getattr(sql, query.__name__.upper())).to_arrow_table()
    assert_same_rows(query(spark, folder), expected)


def test_warc_round_trip_preserves_all_pages(spark, folder):
    expected = Counter(
        (
            page["page_id"],
            len(html),
            base64.b32encode(hashlib.sha1(html).digest()).decode(),
            None,
        )
        for page in pq.read_table(f"{folder}/pages.parquet").to_pylist()
        for html in [page["html"].encode()]
    )
    result_df = queries.warc_round_trip(spark, folder)
    assert (
        collect_row_counts(
            result_df, "page_id", "payload_bytes", "payload_digest", "error"
        )
        == expected
    )


def test_rules_keep_high_quality_documents_meeting_min_length(spark, folder, labels):
    rule_results = collect_by_doc_id(
        queries.quality_ledger(spark, folder), "n_words", "base_failed", "kept"
    )
    for doc_id, quality in labels.items():
        n_words, base_failed, is_kept = rule_results[doc_id]
        assert is_kept == (quality == 1 and n_words >= 50)
        assert not (is_kept and base_failed)


def test_token_digests(spark, folder, texts):
    token_ids = Codec(Tokenizer.load()).encode_all(pa.array(texts)).to_pylist()
    result_df = queries.bpe_round_trip(spark, folder)
    assert collect_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text.encode()))
        for ids, text in zip(token_ids, texts)
    ]


def test_pii_span_lists_and_digests(spark, folder, texts):
    rows = collect_by_doc_id(
        queries.personal_data_spans(spark, folder), "n_email", "base_sha256", "spans"
    )
    for spans, (n_emails, digest, serialized_spans) in zip(
        map(Scanner().scan, texts), rows, strict=True
    ):
        entries = [":".join(map(str, span)) for span in spans]
        structured_entries = [
            entry
            for entry in entries
            if entry.split(":")[0] in queries.STRUCTURED_PII_KINDS
        ]
        assert n_emails == sum(span.kind == "email" for span in spans)
        assert (digest, serialized_spans) == (
            sha256(",".join(structured_entries).encode()),
            ",".join(entries),
        )


def test_predicts_held_out_labels_without_leakage(spark, folder, labels, tmp_path):
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    scored_rows = collect_by_doc_id(
        queries.quality_scores(spark, folder), "held_out", "predicted", "score"
    )
    assert {doc_id for doc_id in labels if scored_rows[doc_id][0]} == held_out_ids
    for quality in (0, 1):
        is_correct = [
            scored_rows[doc_id][1] == quality
            for doc_id in held_out_ids
            if labels[doc_id] == quality
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0

    flipped_labels = [
        (doc_id, quality ^ (doc_id in held_out_ids))
        for doc_id, quality in labels.items()
    ]
    write_parquet_file(
        tmp_path / "labels.parquet", "doc_id long, quality int", flipped_labels
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    rescored_df = queries.quality_scores(spark, str(tmp_path))
    assert (
        collect_by_doc_id(rescored_df, "held_out", "predicted", "score") == scored_rows
    )


def test_detects_licences_without_false_positives(spark, folder, texts):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        ",".join(name for name in phrases if phrases[name] in text) for text in texts
    ]
    assert (
        collect_by_doc_id(queries.licence_scan(spark, folder), "licences") == expected
    )


def test_stage_output_propagates_to_next_stage(spark):
    base_text = generate_text(1, 200)
    unique_text = generate_text(2, 100)
    passage = generate_text(3, 60)
    texts = [
        f"{base_text} {passage}",
        f"{base_text} {passage}",
        replace_random_words(f"{base_text} {passage}", 1, 2),
    ]
    texts += [
        f"{passage} {unique_text}",
        f"{generate_text(4, 70)} ann@example.org",
        base_text.upper(),
        None,
    ]
    docs_df = create_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, None, "web", None) for n, text in enumerate(texts)],
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            materialize(
                stage(spark, stage_outputs[-1] if stage_outputs else docs_df, "")
            )
        )

    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])
    assert collect_by_doc_id(stage_outputs[0], "doc_id") == [0, 1, 2, 3, 4]
    assert collect_by_doc_id(stage_outputs[1], "doc_id") == [0, 3, 4]
    assert collect_by_doc_id(stage_outputs[2], "text") == [
        texts[0],
        unique_text,
        texts[4],
    ]
    final_texts = [texts[0], unique_text, f"{generate_text(4, 70)} [EMAIL]"]
    assert collect_by_doc_id(stage_outputs[3], "text", "n_chars") == [
        (text, len(text)) for text in final_texts
    ]
    token_counts = Codec(Tokenizer.load()).count_all(pa.array(final_texts)).to_pylist()
    assert collect_by_doc_id(stage_outputs[4], "n_tokens") == token_counts


@pytest.mark.parametrize(
    ("stage", "rows_left"), list(zip(dict(corpus_pipeline.STAGES), (2, 10, 20, 20, 20)))
)
def test_each_stage_handles_edge_case_rows(spark, stage, rows_left):
    texts = [generate_text(1, 500), *EDGE_CASE_TEXTS]
    rows = [(n or None, text, None, None, None) for n, text in enumerate(texts)]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows * 2),
        "n_words",
        "kept",
        "n_tokens",
    )
    result_df = materialize(dict(corpus_pipeline.STAGES)[stage](spark, docs_df, ""))
    assert result_df.count() == rows_left
    if stage != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(result_df)


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_parquet_file(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
