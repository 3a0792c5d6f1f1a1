"""Fetch a DataFrame of URLs on the executors, respecting the provider's rate limit."""

from __future__ import annotations

import http.client
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerwind.schemas import INT, TEXT, TIMESTAMP, schema
from ledgerwind.session import register_pickle_by_value

register_pickle_by_value(__name__)

HTTP_RESPONSE_SCHEMA = schema(
    fetched_at=TIMESTAMP, status_code=INT, content_type=TEXT, body=TEXT
)


class HttpResponse(NamedTuple):
    """An HTTP response. All fields are None after a timeout or connection error."""

    status_code: int | None = None
    content_type: str | None = None
    body: str | None = None


def http_get(
    request: Mapping[str, object], headers: Mapping[str, str], timeout: float
) -> HttpResponse:
    """GET ``request["url"]``. HTTP error statuses are returned as normal responses and validated downstream."""
    http_request = urllib.request.Request(request["url"], headers=dict(headers))
    try:
        try:
            response = urllib.request.urlopen(http_request, timeout=timeout)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return HttpResponse(
                response.status,
                response.headers.get("Content-Type"),
                response.read().decode("utf-8", "replace"),
            )
    except (OSError, http.client.HTTPException):
        return HttpResponse()


class WallClock:
    """System clock, in epoch seconds."""

    def now(self) -> float:
        """Return the current time."""
        return time.time()

    def wait_until(self, timestamp: float) -> None:
        """Sleep until ``timestamp``."""
        time.sleep(max(0.0, timestamp - self.now()))


@dataclass(frozen=True)
class Client:
    """HTTP client configuration. Providers expect ``user_agent`` to identify the caller and give contact details."""

    user_agent: str
    connections: int = 8
    transport: Callable[
        [Mapping[str, object], Mapping[str, str], float], HttpResponse
    ] = http_get
    clock: WallClock = WallClock()


def fetch_documents(
    requests_df: DataFrame,
    client: Client,
    timeout: float,
    per_second: float | None = None,
) -> DataFrame:
    """Fetch each row's ``url`` and add the response columns. Persist the result, since every action refetches.

    With ``per_second``, wall-clock time is divided into slots assigned round-robin to the connections,
    and each request waits for its connection's next slot. This enforces the rate limit across executors
    and task retries without coordination, provided the machines' clocks are in sync.
    """
    output_schema = schema(requests_df.schema, HTTP_RESPONSE_SCHEMA)
    arrow_schema = to_arrow_schema(output_schema)
    headers = {"User-Agent": client.user_agent}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection_id = TaskContext.get().partitionId()
        slot = -1
        for batch in batches:
            for request in batch.to_pylist():
                if per_second:
                    earliest_slot = max(
                        slot + 1, math.ceil(client.clock.now() * per_second)
                    )
                    slot = (
                        earliest_slot
                        + (connection_id - earliest_slot) % client.connections
                    )
                    client.clock.wait_until(slot / per_second)
                fetched_at = datetime(1970, 1, 1) + timedelta(
                    seconds=client.clock.now()
                )
                response = client.transport(request, headers, timeout)._asdict()
                yield pa.RecordBatch.from_pylist(
                    [{**request, "fetched_at": fetched_at, **response}], arrow_schema
                )

    return requests_df.repartition(client.connections, "url").mapInArrow(
        fetch_partition, output_schema
    )
