"""Transit API clients that map a DataFrame of requests to a DataFrame of responses.

A request has an ``endpoint`` and a ``request_key``. Its response adds ``url_path``, ``response_id``,
``call_timestamp``, ``status``, ``body`` and ``error``. Failed requests return a row instead of raising.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    max_by,
    raise_error,
    replace,
    struct,
    when,
    xxhash64,
)

from ridelake.functions.values import lookup

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# URL path templates by endpoint. ``{key}`` is a placeholder for a line, stop or cluster ID.
URL_TEMPLATES = {
    "lines": "/api/routers/default/index/routes",
    "clusters": "/api/routers/default/index/routes/{key}/clusters",
    "stops": "/api/routers/default/index/routes/{key}/stops",
    "cities": "/api/city/json",
    "schedules": "/api/ficheHoraires/json?route={key}",
    "occupancy": "/api/stops/{key}/occupancy/json",
    "arrivals": "/api/routers/default/index/clusters/{key}/stoptimes",
}

REQUEST_KEYS = ["endpoint", "request_key"]
_RESPONSE_COLUMNS = ["response_id", "call_timestamp", "status", "body", "error"]
_REQUESTS_PER_CHUNK = 100

Transport = Callable[[str, Mapping[str, str]], tuple[int, str]]


class Api(Protocol):
    """API client interface used by the crawl jobs."""

    def pages(self, endpoint: str) -> DataFrame:
        """Return one request per page of an endpoint that takes no ID."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return one response per request. Persist the result, as each evaluation resends the requests."""


def http_get(
    url: str, headers: Mapping[str, str], timeout: float = 30
) -> tuple[int, str]:
    """Send a GET request and return the status code and body. This is the default transport."""
    request = urllib.request.Request(
        urllib.parse.quote(url, safe=":/?&=%"), headers=dict(headers)
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode()
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode(errors="replace")


@dataclass(frozen=True)
class LiveApi:
    """API client that sends requests from the executors, at most ``max_in_flight`` at a time."""

    spark: SparkSession
    base_url: str
    transport: Transport = http_get
    headers: Mapping[str, str] = field(default_factory=dict)
    templates: Mapping[str, str] = field(default_factory=URL_TEMPLATES.copy)
    max_in_flight: int = 8

    def pages(self, endpoint: str) -> DataFrame:
        """Return a single request, since the live API does not paginate."""
        return self.spark.range(1).select(
            lit(endpoint).alias("endpoint"), lit("all").alias("request_key")
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Send requests sequentially within each partition, so the partition count caps concurrency."""
        base_url = self.base_url
        transport = self.transport
        headers = dict(self.headers)

        def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), _REQUESTS_PER_CHUNK):
                    chunk = batch.iloc[start : start + _REQUESTS_PER_CHUNK]
                    results = [
                        _send_request(transport, base_url + path, headers)
                        for path in chunk.url_path
                    ]
                    yield chunk.join(
                        pd.DataFrame(results, chunk.index, _RESPONSE_COLUMNS[1:])
                    )

        responses = (
            _with_url_path(requests, self.templates)
            .repartition(self.max_in_flight, *REQUEST_KEYS)
            .mapInPandas(
                fetch_batches,
                """endpoint string, request_key string, url_path string, call_timestamp timestamp,
                status int, body string, error string""",
            )
        )
        responses_with_id = responses.withColumn(
            "response_id", xxhash64(*REQUEST_KEYS, "call_timestamp")
        )
        return responses_with_id.select(*REQUEST_KEYS, "url_path", *_RESPONSE_COLUMNS)


@dataclass(frozen=True)
class RecordedApi:
    """API client that replays the latest archived response for each request."""

    archive: DataFrame
    templates: Mapping[str, str] = field(default_factory=URL_TEMPLATES.copy)

    def pages(self, endpoint: str) -> DataFrame:
        """Return one request per recorded page of the endpoint."""
        return (
            self.archive.where(col("endpoint") == endpoint)
            .select(*REQUEST_KEYS)
            .distinct()
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Left-join the requests to the archive. No HTTP calls are made, so no throttling is needed."""
        requests_with_path = _with_url_path(requests, self.templates)
        responses = requests_with_path.join(
            get_latest_attempts(self.archive), REQUEST_KEYS, "left"
        )
        missing_response_error = when(
            col("response_id").isNull(), "no recorded response"
        )
        return responses.withColumn("error", coalesce(missing_response_error, "error"))


def build_requests(df: DataFrame, key_column: str, *endpoints: str) -> DataFrame:
    """Build one request per endpoint for each distinct non-null value of ``key_column``."""
    keys = df.select(col(key_column).alias("request_key")).dropna().distinct()
    return keys.select(explode(lit(list(endpoints))).alias("endpoint"), "request_key")


def get_latest_attempts(responses: DataFrame) -> DataFrame:
    """Return the latest response for each request, whether or not it succeeded."""
    latest = max_by(struct(*_RESPONSE_COLUMNS), struct("call_timestamp", "response_id"))
    return (
        responses.groupBy(*REQUEST_KEYS)
        .agg(latest.alias("latest"))
        .select(*REQUEST_KEYS, "latest.*")
    )


def _with_url_path(requests: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    unknown_endpoint_error = raise_error(
        concat(lit("No URL template for endpoint "), "endpoint")
    )
    template = coalesce(lookup(col("endpoint"), templates), unknown_endpoint_error)
    path = replace(template, lit("{key}"), col("request_key"))
    return requests.select(*REQUEST_KEYS, path.alias("url_path"))


def _send_request(transport: Transport, url: str, headers: Mapping[str, str]) -> tuple:
    requested_at = datetime.now(timezone.utc)
    try:
        status, body = transport(url, headers)
    except Exception as exc:
        return requested_at, None, None, f"{type(exc).__name__}: {exc}"
    return requested_at, status, body, None
