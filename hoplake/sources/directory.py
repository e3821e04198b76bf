"""Source for responses from the directory's paginated HTTP API."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructType

from hoplake import schemas

PAGE_SIZE = 200
TIMEOUT_SECONDS = 30

# The HTTP status and body. Both are None if no response was received.
HttpResponse = tuple[int | None, str | None]

_ATTEMPTS_SCHEMA = schemas.schema(
    StructType(
        [
            schemas.RESPONSES[name]
            for name in ("page", "fetched_at", "http_status", "body")
        ]
    ),
    attempt=IntegerType(),
)


def http_get(url: str) -> HttpResponse:
    """Send a GET request. Failures are returned, not raised, so they can be landed and audited."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Directory:
    """Client for the listings API, with concurrency and retry settings.

    Attributes:
        url: The listings endpoint; ``page`` and ``per_page`` are added as query parameters.
        connections: The number of tasks that request pages concurrently.
        attempts: The maximum number of attempts per page.
        pause_seconds: The backoff after a page's first failure. It doubles with each retry.
        get: Sends one request. Override it to add authentication or use a proxy.
    """

    url: str
    connections: int = 4
    attempts: int = 3
    pause_seconds: float = 1.0
    get: Callable[[str], HttpResponse] = http_get

    def page_url(self, page: int) -> str:
        query = urlencode({"page": page, "per_page": PAGE_SIZE})
        return f"{self.url}{'&' if '?' in self.url else '?'}{query}"

    def request(self, pages: DataFrame) -> DataFrame:
        """Fetch each ``page`` and return one row per request, with a zero-based ``attempt``.

        Every action on the result resends the requests, so write it once and read it back.
        """
        arrow_schema = to_arrow_schema(_ATTEMPTS_SCHEMA)

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for page in batch["page"].to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        list(self._ask_for(page)), arrow_schema
                    )

        return (
            pages.select("page")
            .repartition(self.connections)
            .mapInArrow(fetch_pages, _ATTEMPTS_SCHEMA)
        )

    def _ask_for(self, page: int) -> Iterator[dict]:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            requested_at = datetime.now(UTC)
            status, body = self.get(self.page_url(page))
            yield dict(
                zip(
                    _ATTEMPTS_SCHEMA.names,
                    (page, requested_at, status, body, attempt),
                    strict=True,
                )
            )
            if status == HTTPStatus.OK:
                return
