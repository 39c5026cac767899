"""Utilities for calling the music service from Spark tasks.

The library does not include an HTTP client. The caller supplies ``connect``, which runs once per
task on the executors and returns a function that makes one request.
"""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Client = Callable[..., Mapping[str, Any] | None]
Record = dict[str, Any]

_RESPONSES_PER_BATCH = 100


@dataclass(frozen=True)
class ServiceEndpoint:
    """Connection, rate limit and retry settings for one service endpoint.

    At most ``connections`` tasks call it concurrently, and each waits ``pause`` seconds after a
    request. A request that raises is retried, for up to ``attempts`` attempts in total.
    """

    connect: Callable[[], Client]
    connections: int = 8
    pause: float = 0.0
    attempts: int = 1

    def __post_init__(self) -> None:
        if self.connections < 1 or self.attempts < 1:
            raise ValueError("a service needs at least one connection and one attempt")

    def ask(
        self,
        requests: DataFrame,
        schema: str,
        fetch: Callable[[Client, Record], Record | None],
        on_error: Callable[[Record, Exception], Record | None],
    ) -> DataFrame:
        """Execute the requests, returning at most one row of ``schema`` for each.

        ``fetch`` makes the request. If every attempt raises or returns a row that does not match the
        schema, the result of ``on_error`` is used instead. A failed request therefore does not stop
        the others unless ``on_error`` raises.
        """
        connect = self.connect
        pause = self.pause
        attempts = self.attempts
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        row_type = pa.struct(arrow_schema)

        def fetch_with_retries(client: Client, request: Record) -> pa.Scalar:
            for attempts_left in reversed(range(attempts)):
                try:
                    return pa.scalar(fetch(client, request), row_type)
                except Exception as error:
                    if not attempts_left:
                        return pa.scalar(on_error(request, error), row_type)
                finally:
                    time.sleep(pause)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = connect()
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
                    rows = pa.array(
                        [fetch_with_retries(client, request) for request in chunk],
                        row_type,
                    )
                    yield pa.RecordBatch.from_struct_array(rows.drop_null())

        partitioned_requests = requests.repartition(self.connections, *requests.columns)
        return partitioned_requests.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class MusicService:
    """The three service endpoints called during a load."""

    friends: ServiceEndpoint
    history: ServiceEndpoint
    songs: ServiceEndpoint
