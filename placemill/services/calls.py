"""Call a service once per row, subject to a cluster-wide rate limit."""

import logging
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An HTTP status and a body; both are None if the service could not be reached. A sender that knows
# the original response timestamp, such as a cache, appends it in epoch microseconds.
Reply = tuple[int | None, str | None] | tuple[int | None, str | None, int | None]

# Maximum number of responses that a task buffers, regardless of their size.
_CHUNK_ROWS = 256

_REPLY_DDL = "attempt int, http_status int, body string, received_at bigint"
_REPLY_TYPES = [pa.int32(), pa.int32(), pa.string(), pa.int64()]


def is_transient(status: int | None, body: str | None) -> bool:
    return status is None or status == 429 or status >= 500


@dataclass(frozen=True)
class RequestPolicy:
    """Rules for handling a response: retry, or else send the follow-up request, if any.

    ``chain_length`` names the column holding each row's maximum request count, including the first.
    """

    should_retry: Callable[[int | None, str | None], bool] = is_transient
    next_request: Callable[[dict, int | None, str | None], dict | None] = (
        lambda *args: None
    )
    attempts: int = 3
    chain_length: str | None = None


@dataclass(frozen=True)
class Service:
    """A rate-limited client for an external service.

    ``send`` runs on the executors. It takes one request row as a dict and returns the response.
    ``workers`` tasks share ``calls_per_second`` equally. A request is sent up to ``attempts``
    times (by default, the policy's limit), at least ``retry_pause`` seconds apart. Jobs commit
    responses after at most ``slice_rows`` requests, which bounds the work lost on interruption.
    Each page of a feed counts as one request.
    """

    send: Callable[[dict], Reply]
    calls_per_second: float = 5.0
    workers: int = 5
    attempts: int | None = None
    retry_pause: float = 2.0
    slice_rows: int = 10_000

    def shared_by(self, n_callers: int) -> "Service":
        """Return a copy with the rate limit divided among ``n_callers`` concurrent callers."""
        return replace(self, calls_per_second=self.calls_per_second / n_callers)

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Add the columns that ``send`` needs from other tables, such as cached responses.

        Jobs do this once for all their requests, as a join per slice would take quadratic time.
        """
        return requests

    def call(
        self,
        requests: DataFrame,
        keep_cols: list[str],
        policy: RequestPolicy = RequestPolicy(),
    ) -> DataFrame:
        """Send the requests and return one row per attempt.

        The columns are ``keep_cols``, ``attempt``, ``http_status``, ``body`` and ``received_at``.
        Write the result before using it, since each action on it calls the service again. A retried
        task repeats its calls, but only one task attempt is ever committed to a table.
        """
        send = self.send
        max_attempts = self.attempts or policy.attempts
        retry_pause = self.retry_pause
        interval = self.workers / self.calls_per_second
        schema = StructType(
            [*requests.select(keep_cols).schema, *StructType.fromDDL(_REPLY_DDL)]
        )
        field_names = schema.fieldNames()

        def get_next_request(
            request: dict, status: int | None, body: str | None
        ) -> dict | None:
            if request["attempt"] < max_attempts and policy.should_retry(status, body):
                return request | {"attempt": request["attempt"] + 1}
            next_request = policy.next_request(request, status, body)
            return next_request and next_request | {"attempt": 1}

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rate_limiter = _throttle(interval)
            for chunk in _split_batches(batches):
                types = [*chunk.select(keep_cols).schema.types, *_REPLY_TYPES]
                pending = [request | {"attempt": 1} for request in chunk.to_pylist()]
                while pending:
                    # Retries are batched, so the delay applies once per pass.
                    time.sleep(
                        retry_pause * any(request["attempt"] > 1 for request in pending)
                    )
                    results = [
                        (request, _send_with_timestamp(send, request))
                        for request, _ in zip(pending, rate_limiter)
                    ]
                    rows = [
                        (*map(req.get, [*keep_cols, "attempt"]), *resp)
                        for req, resp in results
                    ]
                    yield pa.record_batch(
                        list(map(pa.array, zip(*rows), types)), field_names
                    )
                    pending = list(
                        filter(
                            None,
                            (get_next_request(req, *resp[:2]) for req, resp in results),
                        )
                    )

        responses = requests.repartition(self.workers, *keep_cols).mapInArrow(
            process_partition, schema
        )
        return responses.withColumn("received_at", timestamp_micros("received_at"))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK_ROWS):
            yield batch.slice(start, _CHUNK_ROWS)


def _throttle(interval: float) -> Iterator[None]:
    """Yield at most once every ``interval`` seconds."""
    while True:
        next_allowed_at = time.monotonic() + interval
        yield
        if (remaining := next_allowed_at - time.monotonic()) > 0:
            time.sleep(remaining)


def _send_with_timestamp(send: Callable[[dict], Reply], request: dict) -> Reply:
    """Send the request and return the response, adding the current time if it has no timestamp."""
    try:
        response = send(request)
    except OSError as error:
        logging.getLogger(__name__).warning("A request got no answer: %s", error)
        response = None, None
    return (*response, time.time_ns() // 1000)[:3]
