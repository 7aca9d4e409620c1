"""Call the price service from Spark tasks, with timeouts, bounded retries and a global rate limit."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Takes a request row and a timeout in seconds. Returns status and body, or raises OSError.
Transport = Callable[[Mapping, float], tuple[int, str | None]]

_FETCH_RESULT_SCHEMA = pa.schema(
    {
        "attempts": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "succeeded": pa.bool_(),
    }.items()
)
# Request Timeout and Too Many Requests; retrying does not help with any other client error.
_RETRYABLE_CLIENT_ERRORS = (408, 429)
_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, rate limit and retry settings. The rate limit is shared by all connections and includes retries."""

    connections: int = 4
    requests_per_second: float = 4.0
    timeout_seconds: float = 30.0
    max_attempts: int = 4
    first_backoff_seconds: float = 1.0


@dataclass(frozen=True)
class HttpTransport:
    """Sends ``GET <base_url>/<endpoint>?<params>``. A ``file:`` URL, which has no status, replays saved responses."""

    base_url: str

    def __call__(self, request: Mapping, timeout: float) -> tuple[int, str | None]:
        url = f"{self.base_url.rstrip('/')}/{request['endpoint']}?{request['params']}".removesuffix(
            "?"
        )
        headers = {"Accept": "application/json", "User-Agent": "pricetrail"}
        try:
            with urlopen(Request(url, headers=headers), timeout=timeout) as response:
                return response.status or 200, response.read().decode()
        except HTTPError as error:
            error.close()
            return error.code, None
        except (HTTPException, UnicodeDecodeError) as error:
            raise ConnectionError(f"unreadable answer from {url}") from error


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _is_record_array(body: str | None) -> bool:
    try:
        records = json.loads(body or "", parse_constant=_reject_json_constant)
    except ValueError:
        return False
    return isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )


class RateLimitedConnection:
    """A per-task connection to the service, throttled to its share of the rate limit."""

    def __init__(self, transport: Transport, policy: FetchPolicy, clock=time):
        self._transport = transport
        self._policy = policy
        self._clock = clock
        self._next_call = clock.monotonic()

    def _call(self, request: Mapping, backoff: float) -> tuple[int | None, str | None]:
        self._clock.sleep(max(backoff, self._next_call - self._clock.monotonic()))
        self._next_call = (
            self._clock.monotonic()
            + self._policy.connections / self._policy.requests_per_second
        )
        try:
            return self._transport(request, self._policy.timeout_seconds)
        except OSError as error:
            return None, repr(error)

    def ask(self, request: Mapping) -> dict:
        """Send a request, retrying with exponential backoff.

        Stop on a 200 response with an array of records, on a non-retryable client error, or after ``max_attempts``.
        """
        backoff = 0.0
        for attempt in range(1, self._policy.max_attempts + 1):
            status, body = self._call(request, backoff)
            succeeded = status == 200 and _is_record_array(body)
            non_retryable = (
                status in range(400, 500) and status not in _RETRYABLE_CLIENT_ERRORS
            )
            if succeeded or non_retryable:
                break
            backoff = self._policy.first_backoff_seconds * 2 ** (attempt - 1)
        return {
            "attempts": attempt,
            "http_status": status,
            "body": body,
            "succeeded": succeeded,
        }


def fetch(
    requests_df: DataFrame, transport: Transport, policy: FetchPolicy
) -> DataFrame:
    """Send each request and add ``attempts``, the last ``http_status`` and ``body``, and ``succeeded`` to its row.

    After a network error the status is null and the body describes the error. Every action on the result
    calls the service again, so materialize it before reuse.
    """

    def call_service(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = RateLimitedConnection(transport, policy)
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                results = pa.RecordBatch.from_pylist(
                    [connection.ask(row) for row in chunk.to_pylist()],
                    _FETCH_RESULT_SCHEMA,
                )
                yield pa.record_batch(
                    chunk.columns + results.columns,
                    names=chunk.schema.names + _FETCH_RESULT_SCHEMA.names,
                )

    schema = StructType([*requests_df.schema, *from_arrow_schema(_FETCH_RESULT_SCHEMA)])
    return requests_df.repartition(policy.connections).mapInArrow(call_service, schema)
