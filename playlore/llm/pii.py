"""PII detection and redaction: emails, IP addresses, secrets, and card, phone and account numbers."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.llm.batches import map_text_arrays
from playlore.llm.documents import sanitize_text
from playlore.llm.pii_parsers import Scanner, Span

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``pii_spans`` column of ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start, then by ``KINDS`` order; spans of the same kind never overlap. Null
    or empty text has no spans. Each row is scanned independently and in full, regardless of its
    other columns.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(map(Scanner().scan, texts.to_pylist()), _SPANS_TYPE)

    spans = map_text_arrays(
        sanitize_text(), scan, "array<struct<kind string, start long, end long>>"
    )
    return docs.withColumn("pii_spans", spans)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder of the first span's kind. Null text stays null.
    """

    def redact(texts: pa.Array) -> pa.Array:
        scanner = Scanner()
        return pa.array(
            (_redact_spans(t, scanner.scan(t)) for t in texts.to_pylist()), pa.string()
        )

    redacted = map_text_arrays(sanitize_text(), redact, "string")
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def _redact_spans(text: str, spans: Iterable[Span]) -> str | None:
    """Replace the spans in the text with placeholders.

    Return None if there are no spans, to avoid sending unchanged text back to the JVM.
    """
    parts, last_end = [], 0
    for kind, start, end in spans:
        if start >= last_end:
            parts += [text[last_end:start], f"[{kind.upper()}]"]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]]) if parts else None
