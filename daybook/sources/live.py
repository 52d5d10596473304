"""Fetch paginated collections from the live REST service, on the executors.

The fetch only records raw HTTP responses. Run outcomes are determined and records are validated
later from the stored responses, so retrying downstream steps does not call the service again.
"""

from __future__ import annotations

import logging
import os
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.scratch import materialize
from daybook.sources import protocol
from daybook.sources.http import HttpResponse, Transport, http_get, is_same_origin
from daybook.sources.tables import RESPONSES

log = logging.getLogger(__name__)

# The media type and API version that the issue record schema targets.
_API_HEADERS = {
    "Accept": "application/vnd.github+json",
    "X-GitHub-Api-Version": "2022-11-28",
}


@dataclass(frozen=True)
class RestServiceConfig:
    """Connection settings for the REST service.

    Attributes:
        token_variable: the executors' environment variable that holds the bearer token. The token
            itself never appears in query plans, logs or recorded responses.
        connections: the maximum number of concurrent fetch tasks.
        requests_per_hour: the rate limit, split evenly across the tasks that have runs.
        max_retries: the maximum number of retries for a throttled request.
    """

    base_url: str
    token_variable: str = "DAYBOOK_API_TOKEN"
    connections: int = 8
    requests_per_hour: float = 5_000
    max_retries: int = protocol.MAX_RETRIES
    timeout_seconds: float = 30.0
    transport: Transport = http_get
    now: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep

    def token(self) -> str:
        token = os.environ.get(self.token_variable)
        if not token:
            raise RuntimeError(
                f"set {self.token_variable} in the executors' environment"
            )
        return token


def record_responses(runs: DataFrame, config: RestServiceConfig) -> DataFrame:
    """Fetch every valid request in `runs` and return materialized rows with the `RESPONSES` schema.

    Each page links to the next, so pagination is sequential within a run and parallel across runs.
    A task holds one page in memory at a time.
    """
    response_schema = StructType(StructType.fromDDL(RESPONSES.schema).fields[1:])
    arrow_schema = to_arrow_schema(response_schema)
    requests = protocol.plan_requests(runs, config.base_url).where(
        "first_url IS NOT NULL"
    )
    partition_id = pmod(F.hash("run_id"), config.connections)
    num_active_tasks = requests.select(partition_id).distinct().count()

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(config, num_active_tasks)
        for batch in batches:
            for request in batch.to_pylist():
                for row in client.exchanges(**request):
                    yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return materialize(
        requests.select("run_id", "first_url", "max_pages")
        .repartitionById(config.connections, partition_id)
        .sortWithinPartitions("run_id")
        .mapInArrow(fetch_partition, response_schema)
        .select(monotonically_increasing_id().alias("response_id"), "*")
    )


class RateLimitedClient:
    """Per-task HTTP client that spaces requests to stay within its share of the rate limit."""

    def __init__(self, config: RestServiceConfig, num_active_tasks: int = 1) -> None:
        self._service = config
        self._spacing = 3_600 * num_active_tasks / config.requests_per_hour
        self._next_turn = 0.0

    def exchanges(self, run_id: int, first_url: str, max_pages: int) -> Iterator[dict]:
        """Yield one row per HTTP response in a run, up to its last page or first failure."""
        url = first_url
        visited_urls = set()
        throttle_count = 0
        while url not in visited_urls and len(visited_urls) < max_pages:
            sent_at, response = self._send(url)
            yield {
                "run_id": run_id,
                "request_url": url,
                "requested_at": sent_at,
                **vars(response),
            }
            if _is_throttled(response):
                throttle_count += 1
                if not self._back_off(response, throttle_count):
                    return
                continue
            next_link = re.search(protocol.NEXT_LINK, response.link_header or "")
            if (
                next_link is None
                or response.status_code is None
                or response.status_code >= 400
            ):
                return
            visited_urls.add(url)
            url, throttle_count = next_link[1], 0
            if not is_same_origin(url, first_url):
                log.warning(
                    "Run %d ends at a link that is broken or leaves the host", run_id
                )
                return

    def _send(self, url: str) -> tuple[datetime, HttpResponse]:
        config = self._service
        headers = {
            **_API_HEADERS,
            "Authorization": f"Bearer {config.token()}",
            "User-Agent": "daybook",
        }
        delay = self._next_turn - config.now()
        if delay > 0:
            config.sleep(delay)
        now = config.now()
        self._next_turn = now + self._spacing
        sent_at = datetime.fromtimestamp(now, UTC).replace(tzinfo=None)
        return sent_at, config.transport(url, headers, config.timeout_seconds)

    def _back_off(self, response: HttpResponse, attempt: int) -> bool:
        """Delay the next request per `recorded.throttle_waits`; return False to stop retrying."""
        header = (
            response.ratelimit_reset
            if response.retry_after is None
            else response.retry_after
        )
        match = re.match(
            protocol.SECONDS_HEADER, str(2**attempt) if header is None else header
        )
        if attempt > self._service.max_retries or match is None:
            return False
        now, delay = self._service.now(), float(match[1])
        if response.retry_after is None and header is not None:
            delay = max(delay - now, protocol.MIN_RESET_WAIT_SECONDS)
        log.info("Throttled on attempt %d; waiting %.1f seconds", attempt, delay)
        self._next_turn = max(self._next_turn, now + delay)
        return True


def _is_throttled(resp: HttpResponse) -> bool:
    return resp.status_code == 429 or (resp.status_code, resp.ratelimit_remaining) == (
        403,
        "0",
    )
