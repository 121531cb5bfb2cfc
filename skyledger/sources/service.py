"""Poll the current-weather API for many locations in parallel on the executors."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.session import get_core_count, pickle_module_by_value
from skyledger.sources.landing import LANDED_SCHEMA

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class Request:
    """A single request attempt for one location. The URL contains the secret API key."""

    url: str = field(repr=False)
    timeout: float
    location: Mapping[str, Any]
    attempt: int


# Returns the status code and body, or raises OSError if no response is received.
Transport = Callable[[Request], tuple[int, str]]


def http_get(request: Request) -> tuple[int, str]:
    """Send an HTTP GET request and return the status code and body, even for HTTP errors."""
    try:
        with urllib.request.urlopen(request.url, timeout=request.timeout) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class WeatherService:
    """A weather API client that retries with exponential backoff. Durations are in seconds.

    Include `None` in `retry_statuses` to also retry when no response is received.
    """

    endpoint: str
    api_key: str = field(repr=False)
    transport: Transport = http_get
    timeout: float = 10.0
    retries: int = 2
    retry_wait: float = 1.0
    retry_statuses: frozenset[int | None] = frozenset({503})

    def ask(self, location: Mapping[str, Any]) -> dict[str, Any]:
        """Fetch one location, retrying as configured, and return the last response as a record."""
        query = {"q": location["search_text"], "units": "metric", "appid": self.api_key}
        url = f"{self.endpoint}?{urllib.parse.urlencode(query)}"
        for attempt in count(1):
            status, body = self._send(Request(url, self.timeout, location, attempt))
            if status not in self.retry_statuses or attempt > self.retries:
                break
            time.sleep(self.retry_wait * 2 ** (attempt - 1))
        return {
            "location_id": location["location_id"],
            "polled_at": datetime.now(timezone.utc),
            "status": status,
            "body": body,
            "attempts": attempt,
        }

    def _send(self, request: Request) -> tuple[int | None, str | None]:
        try:
            status, body = self.transport(request)
        except (OSError, HTTPException):
            return None, None
        except Exception as error:
            raise RuntimeError(
                f"The transport failed: {self._redact(repr(error))}"
            ) from None
        return status, self._redact(body)

    def _redact(self, text: str | None) -> str | None:
        """Redact the API key, since error pages and exceptions often include the full URL."""
        if text and self.api_key:
            for key_variant in (self.api_key, urllib.parse.quote_plus(self.api_key)):
                text = text.replace(key_variant, "<redacted>")
        return text


def poll(
    locations: DataFrame,
    service: WeatherService,
    tasks: int | None = None,
    threads: int = 4,
) -> DataFrame:
    """Return one API response for each active location with a non-null `search_text`.

    Every action on the result calls the API again, so write it to the landing folder before using
    it. At most `tasks * threads` requests run concurrently.

    `seq` increments from the poll's start time in epoch nanoseconds. A request takes far longer
    than a nanosecond, so later polls always get higher values without a persisted counter.
    """
    tasks = tasks or get_core_count(locations.sparkSession)
    first_seq = time.time_ns()
    schema = to_arrow_schema(LANDED_SCHEMA)

    def poll_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seq_numbers = count(first_seq + TaskContext.get().partitionId(), step=tasks)
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                responses = pool.map(service.ask, batch.to_pylist())
                rows = [
                    {"seq": next(seq_numbers), **response} for response in responses
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    active_locations = locations.where("active AND search_text IS NOT NULL")
    return active_locations.repartition(tasks, "location_id").mapInArrow(
        poll_partition, LANDED_SCHEMA
    )
