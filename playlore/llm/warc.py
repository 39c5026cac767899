"""Read and write web pages as WARC archives with deduplicated payloads.

Tasks stream the files through PyArrow, so a folder may be local, on HDFS, S3 or GCS.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from playlore.llm.batches import MAX_SLICE_BYTES, split_text_batches
from playlore.llm.documents import sanitize_text
from playlore.llm.steps import materialize
from playlore.llm.warc_format import Record, digest, encode_record, read_records
from playlore.operators.joins import skew_join
from playlore.storage import files
from playlore.storage.parquet import require_empty_paths

FILE_BYTES = 1 << 30
RECORDS_SCHEMA = (
    "path string, offset long, record_type string, record_id string, refers_to_id string, "
    "page_id long, url string, captured_at string, payload_digest string, payload_bytes long, "
    "payload binary, error string"
)

# Standard WARC profile for a revisit whose payload matches an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_HEADER_BYTES = 1000


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> int:
    """Archive pages (``page_id``, ``url``, ``html``) in a new folder; return the number of records.

    Each row produces one record whose payload is its UTF-8 html, or empty if the html is null.
    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id is written
    as a response and the rest as revisits. Null ids sort last, and rows tied for the smallest id
    are all responses. A missing URL is written as ``about:blank``. Other columns are ignored.

    Files are moved to their final names only when complete, and task retries are idempotent.
    """
    spark = pages.sparkSession
    require_empty_paths(spark, folder)
    location = files.make_folder(spark, folder)
    df = pages.select(
        F.col("page_id").cast("long"), "url", sanitize_text("html").alias("text")
    )
    df = df.withColumn("content", F.unhex(F.sha2("text", 256)))
    duplicate_payloads = materialize(
        df.where(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    original_id = F.nullif("first_id", "page_id").alias("original_id")
    write_partition = partial(
        _write_files,
        location=location,
        date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    record_counts = (
        skew_join(df, duplicate_payloads, "content", "left")
        .select("page_id", "url", "text", original_id)
        .sortWithinPartitions("page_id", "url", "text")
        .mapInArrow(write_partition, "records long")
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` files under a folder into one ``RECORDS_SCHEMA`` row per record.

    Each file is read sequentially by one task, and block and payload digests are verified. A
    corrupt record produces a row with an ``error`` without affecting other records. ``payload`` is
    null unless ``with_payloads`` is set; a revisit's own payload is empty.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    row_type = to_arrow_type(StructType.fromDDL(RECORDS_SCHEMA))
    read_partition = partial(
        _read_files, row_type=row_type, with_payloads=with_payloads
    )
    return reader.load(folder).select("path").mapInArrow(read_partition, RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response's ``payload_bytes`` and page id (as ``refers_to``).

    Both are null if the response is missing or corrupt.
    """
    responses = (
        records.where("record_type = 'response' AND error IS NULL")
        .groupBy(F.col("record_id").alias("refers_to_id"), "payload_digest")
        .agg(
            F.min("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload_bytes")
    resolved = skew_join(
        revisits, responses, ["refers_to_id", "payload_digest"], "left"
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _file_system(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", location
    ).groups("")
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")


def _write_files(
    batches: Iterator[pa.RecordBatch], location: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _file_system(location)
    pages = (
        page for batch in split_text_batches(batches) for page in batch.to_pylist()
    )
    members = (_encode_page(date=date, **page) for page in pages)
    for file_index, first_member in enumerate(members):
        temp_path = f"{folder}/.draft-{uuid4().hex}"
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for member in chain([first_member], members):
                file.write(member)
                record_count += 1
                if file.tell() >= file_bytes:
                    break
        file_name = (
            f"pages-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
        )
        file_system.move(temp_path, f"{folder}/{file_name}")
        yield pa.record_batch({"records": [record_count]})


def _encode_page(
    page_id: int | None, url: str | None, text: str, original_id: int | None, date: str
) -> bytes:
    payload = text.encode()
    payload_digest = digest(payload)
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    if original_id is None:
        return encode_record(headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    headers["WARC-Refers-To"] = _record_id(original_id, payload_digest)
    return encode_record(headers, _HTTP_HEADER_TEMPLATE % len(payload))


def _record_id(page_id: int | None, payload_digest: str) -> str:
    """Return a deterministic id, so a revisit can reference its response without a lookup."""
    name = f"page:{page_id}:{payload_digest}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _read_files(
    batches: Iterator[pa.RecordBatch], row_type: pa.StructType, with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for location in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, path = _file_system(location)
        with file_system.open_input_file(path) as stream:
            for record in read_records(stream):
                rows.append(_record_to_row(location, record, with_payloads))
                buffered_bytes += _HEADER_BYTES + len(record.payload or b"")
                if buffered_bytes >= MAX_SLICE_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _record_to_row(path: str, record: Record, with_payload: bool) -> dict:
    get_header = record.headers.get
    page_id = get_header("page-id", "")
    is_valid_id = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return {
        "path": path,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to_id": get_header("warc-refers-to"),
        "page_id": int(page_id) if is_valid_id else None,
        "url": get_header("warc-target-uri"),
        "captured_at": get_header("warc-date"),
        "payload_digest": get_header("warc-payload-digest", "").partition(":")[2]
        or None,
        "payload_bytes": None if record.payload is None else len(record.payload),
        "payload": record.payload if with_payload else None,
        "error": record.error,
    }
