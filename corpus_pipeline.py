"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.llm.bpe import Tokenizer, count_tokens
from playlore.llm.jaccard import drop_near_duplicates
from playlore.llm.packing import pack_sequences
from playlore.llm.pii import redact_personal_data
from playlore.llm.quality_rules import filter_by_policy
from playlore.llm.queries import read_table
from playlore.llm.steps import materialize
from playlore.llm.substrings import without_repeated_passages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return filter_by_policy(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages. Rows are kept even if their text becomes empty."""
    return _recompute_n_chars(without_repeated_passages(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped."""
    return _recompute_n_chars(redact_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences. A document with no tokens gets a row with no sequence."""
    return pack_sequences(count_tokens(docs, Tokenizer.load()))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's documents, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` as the text length, or null if the text is null."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))
