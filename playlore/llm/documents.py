"""Helpers for keying documents and attaching results, preserving any additional columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.operators.joins import skew_join

# Document identifier and corpus sort key. Rows with the same id and text are one document.
# Different texts with the same id are distinguished by their hash, and null ids sort last.
DOCUMENT_KEY = ("doc_key", "version")
_MAX_DOC_ID = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``DOCUMENT_KEY``, the full sanitized ``text`` and the original ``row`` as a struct.

    When ids are unique, as they usually are, ``version`` is a constant 0 and adds no shuffle
    overhead.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias(
        "doc_key"
    )
    num_duplicate_ids = docs.groupBy(doc_key).count().where("count > 1").count()
    version = F.xxhash64("text") if num_duplicate_ids else F.lit(0).cast("long")
    return docs.select(
        doc_key,
        version.alias("version"),
        sanitize_text().alias("text"),
        F.struct("*").alias("row"),
    )


def _get_unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a column, overwriting any column with the same name."""
    temp_column = _get_unused_column_name(df)
    return _flatten_struct(df.withColumn(temp_column, struct), temp_column)


def _flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting columns with the same names."""
    field_names = df.schema[column].dataType.names
    return df.withColumns({name: F.col(column)[name] for name in field_names}).drop(
        column
    )


def join_results(keyed_docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to the documents, returning the original and result columns.

    ``keyed_docs`` is the output of :func:`with_document_key`. ``results`` must have at most one row
    per ``DOCUMENT_KEY``. Result columns are null for unmatched documents.
    """
    temp_column = _get_unused_column_name(keyed_docs.select("row.*"))
    result_columns = [name for name in results.columns if name not in DOCUMENT_KEY]
    joined = skew_join(keyed_docs, results, DOCUMENT_KEY, "left")
    return _flatten_struct(
        joined.select("row.*", F.struct(*result_columns).alias(temp_column)),
        temp_column,
    )
