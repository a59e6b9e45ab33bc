"""Rate-limited, cached calls to an external street search service from Spark tasks.

The service's rate limit applies to the whole job. Time is divided into slots, and each of a fixed
number of partitions (`lanes`) may only start a request in its own slots, so slow requests overlap
while their start times stay spaced out. Every response is persisted before the next request is
sent. A retried task or restarted job reads the cached responses instead of repeating the requests.
"""

import hashlib
import json
import math
import re
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flatmart.operators.tasks import ship_module_to_executors

ship_module_to_executors(__name__)

MAX_ATTEMPTS = 3
RATE_LIMITED = HTTPStatus.TOO_MANY_REQUESTS.value

SearchResponse = tuple[int | None, str | None]
"""An HTTP status and response body; both are None if the connection failed."""


@dataclass(frozen=True)
class HttpSearch:
    """An HTTP GET search client that sends the street in the query parameter `street_parameter`."""

    url: str
    street_parameter: str = "q"
    headers: Mapping[str, str] = field(default_factory=dict)
    timeout_s: float = 10.0

    def __call__(self, street: str) -> SearchResponse:
        separator = "&" if "?" in self.url else "?"
        request_url = (
            f"{self.url}{separator}{urlencode({self.street_parameter: street})}"
        )
        request = Request(request_url, headers=dict(self.headers))
        try:
            with urlopen(request, timeout=self.timeout_s) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class SearchService:
    """A search function with its rate limit, retry and concurrency settings."""

    search: Callable[[str], SearchResponse]
    seconds_between_calls: float = 0.3
    seconds_before_retry: float = 5.0
    lanes: int = 4

    def fetch(self, streets: DataFrame, cache_uri: str) -> DataFrame:
        """Fetch search responses, one row per attempt, for distinct values of `street_name`."""

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            client = _TaskClient(self, TaskContext.get().partitionId(), cache_uri)
            for batch in batches:
                attempts = [
                    row
                    for street in batch.street_name
                    for row in client.attempts(street)
                ]
                yield pd.DataFrame(attempts, dtype=object)

        partitioned = streets.select("street_name").repartition(
            self.lanes, "street_name"
        )
        attempts = partitioned.mapInPandas(
            fetch_partition,
            "street_name string, micros long, http_status int, body string",
        )
        return attempts.selectExpr(
            "xxhash64(street_name, micros) AS response_id",
            "street_name",
            "timestamp_micros(micros) AS requested_at",
            "http_status",
            "body",
        )


class _TaskClient:
    """A per-task search client that handles rate limiting, retries and response caching."""

    def __init__(self, service: SearchService, partition_id: int, cache_uri: str):
        self._service = service
        self._number = partition_id
        self._files, self._folder = fs.FileSystem.from_uri(
            re.sub("^s3a:", "s3:", cache_uri)
        )

    def attempts(self, street: str) -> Iterator[dict]:
        """Yield up to `MAX_ATTEMPTS` responses, retrying on HTTP 429 or a connection failure."""
        cache_key = hashlib.sha256(street.encode()).hexdigest()
        for attempt in range(MAX_ATTEMPTS):
            path = f"{self._folder}/{cache_key[:3]}/{cache_key}-{attempt}.json"
            response = self._read(path) or self._call(
                street, path, is_retry=attempt > 0
            )
            yield response
            if response["http_status"] not in (None, RATE_LIMITED):
                return

    def _read(self, path: str) -> dict | None:
        if not self._files.get_file_info(path).is_file:
            return None
        with self._files.open_input_stream(path) as stream:
            return json.loads(stream.read())

    def _call(self, street: str, path: str, is_retry: bool) -> dict:
        if is_retry:
            time.sleep(self._service.seconds_before_retry)
        self._wait_for_slot()
        micros = time.time_ns() // 1_000
        status, body = self._service.search(street)
        response = {
            "street_name": street,
            "micros": micros,
            "http_status": status,
            "body": body,
        }

        temp_path = f"{path}.{uuid.uuid4().hex}"
        self._files.create_dir(path.rpartition("/")[0])
        with self._files.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(response).encode())
        self._files.move(temp_path, path)
        return response

    def _wait_for_slot(self) -> None:
        interval = self._service.seconds_between_calls
        num_partitions = self._service.lanes
        if interval > 0:
            next_slot = math.floor(time.time() / interval) + 1
            assigned_slot = next_slot + (self._number - next_slot) % num_partitions
            time.sleep(max(assigned_slot * interval - time.time(), 0))
