"""Named queries that take ``(spark, folder)`` and apply an operator to a whole exported table.

Large results, such as texts and token ids, are reported as counts and digests.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.llm.bpe import Tokenizer, count_tokens, encode_packed
from playlore.llm.jaccard import find_near_duplicate_groups
from playlore.llm.licences import (
    load_builtin_examples,
    fit_licence_model,
    scan_licences,
)
from playlore.llm.neighbours import TreeIndex
from playlore.llm.packing import pack_sequences
from playlore.llm.pii import find_personal_data
from playlore.llm.quality_classifier import fit_quality_model, with_measurements
from playlore.llm.quality_rules import (
    LENIENT_POLICY,
    apply_policy,
    evaluate_quality_rules,
)
from playlore.llm.steps import materialize
from playlore.llm.substrings import remove_repeated_passages
from playlore.llm.warc import read_warc, resolve_revisits, write_warc
from playlore.storage.scratch import create_scratch_folder

FOLDS = 5
GOOD_SCORE_THRESHOLD = 0.3
QUERY_ID_STRIDE = 50
# PII types that are detected by format alone, without a context keyword.
STRUCTURED_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each page's record metadata."""
    archive_dir = create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), archive_dir, datetime.now(UTC))
    records = materialize(read_warc(spark, archive_dir, with_payloads=False))
    return resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and rule results; ``base_failed`` uses the lenient policy."""
    rule_results = apply_policy(evaluate_quality_rules(_read_texts(spark, folder)))
    report = rule_results.withColumn("base_failed", LENIENT_POLICY.violations() != 0)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return report.select(
        *leading_cols, *(name for name in report.columns if name not in leading_cols)
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    return encode_packed(_read_texts(spark, folder), Tokenizer.load()).select(
        "doc_id",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's spans as ``kind:start:end``, with structured PII counts and a digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_personal_data(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRUCTURED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*STRUCTURED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("pii_spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, training on the positive labels outside one ``held_out`` fold."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    corpus = materialize(with_measurements(_read_texts(spark, folder)).drop("text"))
    trusted = read_table(spark, folder, "labels").where(
        (F.col("quality") == 1) & ~held_out
    )
    score = fit_quality_model(corpus, trusted).score()
    scored = corpus.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's confirmed licences and its per-paragraph findings as JSON."""
    model = fit_licence_model(load_builtin_examples(spark))
    return scan_licences(_read_texts(spark, folder), model).select(
        "doc_id",
        "licence",
        F.array_join("licences", ",").alias("licences"),
        F.to_json("licence_findings").alias("findings"),
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and number of matches."""
    return find_near_duplicate_groups(_read_texts(spark, folder)).drop("text")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find five nearest neighbours for each vector whose id is a multiple of ``QUERY_ID_STRIDE``."""
    vectors = read_table(spark, folder, "embeddings")
    return TreeIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of removed duplicate words and a digest of the remaining text."""
    normalised_text = F.regexp_replace("kept_text", r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")
    return remove_repeated_passages(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalised_text), 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document's tokens to positions in training sequences."""
    return pack_sequences(count_tokens(_read_texts(spark, folder), Tokenizer.load()))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
