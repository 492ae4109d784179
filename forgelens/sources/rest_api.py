"""Source for the code-hosting service's REST API. Executors fetch paginated endpoints in parallel."""

import math
import re
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from http import HTTPStatus
from itertools import count, islice
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.sources.scratch import scratch_path, staged

# Base URL and recommended request headers for the public API.
API_URL = "https://api.github.com"
API_HEADERS = {
    "Accept": "application/vnd.github+json",
    "X-GitHub-Api-Version": "2022-11-28",
}

PAGES_PER_RANGE = 20
PAGES_PER_TASK = 200

_LINK_PATTERN = re.compile(r'<([^>]*)>\s*;\s*rel="(\w+)"')
_PAGE_PARAMETER_PATTERN = r"(?<=[?&]page=)\d+"


class ApiError(RuntimeError):
    """Raised when the API does not return a valid page."""


@dataclass(frozen=True)
class Response:
    """An HTTP response with lowercase header names."""

    status: int
    body: str
    headers: Mapping[str, str] = field(default_factory=dict)

    def link(self, relation: str) -> str | None:
        """Return the ``Link`` header URL for a relation such as ``next``, if present."""
        return next(
            (
                url
                for url, name in _LINK_PATTERN.findall(self.headers.get("link", ""))
                if name == relation
            ),
            None,
        )


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> Response:
    """Send one GET request. Headers, including the auth token, are not forwarded on redirects."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        response_headers = {
            name.lower(): value for name, value in response.headers.items()
        }
        return Response(
            response.status, response.read().decode(errors="replace"), response_headers
        )


@dataclass(frozen=True)
class ApiClient:
    """REST API client. At most ``connections`` requests are in flight across the whole cluster."""

    token: str = field(repr=False)
    connections: int = 8
    timeout: float = 30
    attempts: int = 4
    backoff_seconds: float = 2
    transport: Callable[[str, Mapping[str, str], float], Response] = http_get

    def get(self, url: str) -> Response:
        """Fetch one page. Retry on rate limits, server errors and connection errors; raise on any other error."""
        headers = {**API_HEADERS, "Authorization": f"Bearer {self.token}"}
        for attempt in range(1, self.attempts + 1):
            try:
                response = self.transport(url, headers, self.timeout)
            except OSError as error:
                response = Response(HTTPStatus.SERVICE_UNAVAILABLE, str(error))
            retry_delay = self._seconds_before_retry(response, attempt)
            if retry_delay is None or attempt == self.attempts:
                break
            time.sleep(retry_delay)
        if response.status == HTTPStatus.NO_CONTENT:
            return Response(response.status, "[]")
        if response.status != HTTPStatus.OK or not response.body.lstrip().startswith(
            "["
        ):
            raise ApiError(f"GET {url} answered {response.status}: {response.body}")
        return response

    def follow(self, url: str | None) -> Iterator[tuple[str, Response]]:
        """Yield ``(url, response)`` for each page, starting at ``url`` and following ``next`` links."""
        while url is not None:
            response = self.get(url)
            next_url = response.link("next")
            if next_url is not None and urlsplit(next_url)[:2] != urlsplit(url)[:2]:
                raise ApiError(f"Refusing to send the token to {next_url}")
            yield url, response
            url = next_url

    def _seconds_before_retry(self, response: Response, attempt: int) -> float | None:
        if response.status < HTTPStatus.BAD_REQUEST:
            return None
        if response.headers.get("retry-after", "").isdigit():
            return int(response.headers["retry-after"])
        if (
            response.headers.get("x-ratelimit-remaining") == "0"
            and "x-ratelimit-reset" in response.headers
        ):
            return max(
                int(response.headers["x-ratelimit-reset"]) - time.time(),
                self.backoff_seconds,
            )
        if (
            response.status == HTTPStatus.TOO_MANY_REQUESTS
            or response.status >= HTTPStatus.INTERNAL_SERVER_ERROR
        ):
            return self.backoff_seconds * 2 ** (attempt - 1)
        return None


def fetch_lists(endpoints: DataFrame, client: ApiClient) -> DataFrame:
    """Fetch all pages of each row's ``url``. Return the input row once per ``page``, with its ``url`` and ``body``.

    The first page of every endpoint is fetched up front. If it links to the last page, the rest are
    split into page ranges across tasks, so a very large endpoint does not become a straggler. Other
    endpoints are fetched one range at a time. Pages are written as they arrive, so downstream steps and
    executor loss never trigger a refetch, and a failed task retries only its own few ranges.
    """
    folder = scratch_path(endpoints.sparkSession, "api-pages")
    keys = endpoints.columns
    first_page_columns = {
        "first_url": F.col("url"),
        "page": F.lit(1),
        "length": F.lit(1),
        "is_open": F.lit(True),
    }
    latest_pages = _fetch_to_folder(
        endpoints.withColumns(first_page_columns), client, f"{folder}/0"
    )
    reader = endpoints.sparkSession.read.schema(latest_pages.schema).option(
        "recursiveFileLookup", True
    )

    for step in count(1):
        frontier_pages = latest_pages.filter("is_open AND next_url IS NOT NULL")
        if frontier_pages.isEmpty():
            return reader.parquet(folder).select(*keys, "page", "body")
        visited_urls = reader.parquet(folder).select(
            "first_url", F.col("url").alias("next_url")
        )
        if cyclic_link := visited_urls.join(
            frontier_pages, ["first_url", "next_url"], "left_semi"
        ).first():
            raise ApiError(
                f"The pages of {cyclic_link.first_url} lead back to {cyclic_link.next_url}"
            )
        latest_pages = _fetch_to_folder(
            _plan_next_page_ranges(frontier_pages), client, f"{folder}/{step}"
        )


def _plan_next_page_ranges(frontier_pages: DataFrame) -> DataFrame:
    """Plan the ranges after each page, up to its ``last`` link. The final range stays open, as results can grow."""
    next_page = F.col("page") + 1
    is_numbered = F.regexp_extract(
        "next_url", _PAGE_PARAMETER_PATTERN, 0
    ) == next_page.cast("string")
    last_page = F.when(
        is_numbered,
        F.regexp_extract("last_url", _PAGE_PARAMETER_PATTERN, 0).try_cast("int"),
    )
    range_starts = F.sequence(
        next_page, F.greatest(last_page, next_page), F.lit(PAGES_PER_RANGE)
    )
    numbered_url = F.regexp_replace(
        "next_url", F.lit(_PAGE_PARAMETER_PATTERN), F.col("start").cast("string")
    )
    range_columns = {
        "page": F.col("start"),
        "url": F.when(is_numbered, numbered_url).otherwise(F.col("next_url")),
        "length": F.lit(PAGES_PER_RANGE),
        "is_open": F.ifnull(F.col("start") + PAGES_PER_RANGE > last_page, F.lit(True)),
    }
    return (
        frontier_pages.withColumn("start", F.explode(range_starts))
        .withColumns(range_columns)
        .drop("start")
    )


def _fetch_to_folder(
    page_ranges: DataFrame, client: ApiClient, folder: str
) -> DataFrame:
    """Fetch page ranges into ``folder`` in sequential waves, each running one task per connection."""
    spark = page_ranges.sparkSession
    null_string = F.lit(None).cast("string")
    requests = page_ranges.withColumns(
        {"body": null_string, "next_url": null_string, "last_url": null_string}
    )
    num_waves = math.ceil(
        (requests.agg(F.sum("length")).first()[0] or 1)
        / (client.connections * PAGES_PER_TASK)
    )
    requests_by_wave = requests.withColumn(
        "wave", F.pmod(F.xxhash64("url"), F.lit(num_waves))
    ).repartition("wave")
    with staged(requests_by_wave, spark, partition_by=["wave"]) as staged_requests:
        for wave in range(num_waves):
            wave_df = (
                staged_requests.filter(F.col("wave") == wave)
                .drop("wave")
                .repartition(client.connections, "url")
            )
            wave_df.mapInArrow(
                partial(_fetch_page_ranges, client), wave_df.schema
            ).write.parquet(f"{folder}/{wave}")
    return (
        spark.read.schema(requests.schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def _fetch_page_ranges(
    client: ApiClient, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page_range in batch.to_pylist():
            responses = islice(client.follow(page_range["url"]), page_range["length"])
            for page, (url, response) in enumerate(responses, page_range["page"]):
                links = {
                    "next_url": response.link("next"),
                    "last_url": response.link("last"),
                }
                is_open = (
                    page_range["is_open"]
                    and page == page_range["page"] + page_range["length"] - 1
                )
                row = {
                    **page_range,
                    "page": page,
                    "url": url,
                    "body": response.body,
                    "is_open": is_open,
                    **links,
                }
                yield pa.RecordBatch.from_pylist([row], batch.schema)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
