"""Client for calling the provider's web API from the executors, one request per track."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tonearm.schema import TRACK_DOCUMENTS_SCHEMA

# A single 403 applies to one track; this many consecutive 403s are treated as rejected credentials.
MAX_FORBIDDEN_IN_A_ROW = 20

ANSWERS = StructType(
    [
        StructField("id", StringType()),
        StructField("status", IntegerType()),
        StructField("is_final", BooleanType()),
        *TRACK_DOCUMENTS_SCHEMA,
    ]
)


@dataclass(frozen=True)
class ProviderResponse:
    """The result of one API request. `status` is None if the service could not be reached."""

    status: int | None
    body: str | None = None
    retry_after: float | None = None

    @property
    def is_final(self) -> bool:
        """Whether the response is a success or a non-retryable error."""
        return (
            self.status is not None
            and self.status != HTTPStatus.TOO_MANY_REQUESTS
            and self.status < 500
        )


Provider = Callable[[str], ProviderResponse]


@dataclass(frozen=True)
class HttpProvider:
    """A provider that calls `GET <base_url>/<track id>` with bearer token authentication."""

    base_url: str
    token: str = field(repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, track_id: str) -> ProviderResponse:
        request = Request(f"{self.base_url.rstrip('/')}/{quote(track_id, safe='')}")
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return ProviderResponse(
                    response.status, response.read().decode(errors="replace")
                )
        except HTTPError as error:
            body = error.read().decode(errors="replace")
            retry_after = error.headers.get("Retry-After", "")
            return ProviderResponse(
                error.code, body, float(retry_after) if retry_after.isdigit() else None
            )
        except (OSError, HTTPException):
            return ProviderResponse(None)


@dataclass(frozen=True)
class RateLimit:
    """The API rate limit, split evenly across `workers` tasks. Retries count toward the limit."""

    calls_per_second: float
    workers: int = 8
    attempts: int = 4
    backoff_seconds: float = 1.0

    def __post_init__(self) -> None:
        if min(self.calls_per_second, self.workers, self.attempts) <= 0:
            raise ValueError("calls_per_second, workers and attempts must be positive")


def fetch_responses(
    requests: DataFrame, provider: Provider, limit: RateLimit
) -> DataFrame:
    """Call the provider for each row's `id` and return the response with its `fetch_id`.

    Every action on the result calls the API again, so write it once, with speculative execution disabled.
    """
    schema = to_arrow_schema(ANSWERS)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(provider, limit)
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | client.record(row["id"]) for row in batch.to_pylist()], schema
            )

    worker = F.pmod("fetch_id", F.lit(limit.workers)).cast("int")
    return (
        requests.select("id", "fetch_id")
        .repartitionById(limit.workers, worker)
        .mapInArrow(fetch_partition, ANSWERS)
    )


class RateLimitedClient:
    """A per-task client that throttles requests to its share of the rate limit and retries transient failures."""

    def __init__(self, provider: Provider, limit: RateLimit):
        self._provider, self._limit = provider, limit
        self._forbidden_in_a_row = 0
        self._interval = limit.workers / limit.calls_per_second
        # Delay the first request so the rate limit also holds across consecutive tasks.
        self._next_call = time.monotonic() + self._interval

    def record(self, track_id: str) -> dict[str, object]:
        """Fetch a track and return its output columns. Rejected credentials fail the job with `PermissionError`."""
        for attempt in range(self._limit.attempts):
            time.sleep(max(0.0, self._next_call - time.monotonic()))
            self._next_call = time.monotonic() + self._interval
            resp = self._provider(track_id)
            self._forbidden_in_a_row = (
                self._forbidden_in_a_row + 1
                if resp.status == HTTPStatus.FORBIDDEN
                else 0
            )
            if (
                resp.status == HTTPStatus.UNAUTHORIZED
                or self._forbidden_in_a_row >= MAX_FORBIDDEN_IN_A_ROW
            ):
                raise PermissionError(
                    f"the provider refused the credentials with status {resp.status}"
                )
            if resp.is_final:
                break
            retry_delay = resp.retry_after or self._limit.backoff_seconds * 2**attempt
            self._next_call = max(self._next_call, time.monotonic() + retry_delay)
        fetched_at = datetime.now(UTC).replace(tzinfo=None)
        return {
            "status": resp.status,
            "is_final": resp.is_final,
            "fetched_at": fetched_at,
            "payload": resp.body,
        }
