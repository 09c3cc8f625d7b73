"""Fetch pages from the indicator service in parallel on the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellatlas import schemas
from wellatlas.frames import create_literal_df
from wellatlas.sinks.files import write_parquet
from wellatlas.sources.envelopes import HTTP_OK

# Takes a URL and returns the status and the body. It may raise OSError or HTTPException.
Fetch = Callable[[str], tuple[int | None, str | None]]


def http_fetch(timeout_seconds: float = 60) -> Fetch:
    """Return an HTTP GET function with a timeout. It also accepts ``file:`` URLs, e.g. a mirror."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def get(url: str) -> tuple[int | None, str | None]:
        try:
            response = urllib.request.urlopen(url, timeout=timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status or HTTP_OK, response.read().decode(
                "utf-8-sig", errors="replace"
            )

    return get


def indicator_url(base_url: str) -> Column:
    """Build the URL of a whole indicator: ``<base_url>/<codigo>``."""
    return F.concat(F.lit(base_url.rstrip("/") + "/"), F.url_encode("codigo"))


def page_url(base_url: str) -> Column:
    """Build the URL of one page of an indicator: ``<base_url>/<codigo>?page=<page_id>``."""
    return F.concat(
        indicator_url(base_url), F.lit("?page="), F.col("page_id").cast("string")
    )


def fetch_pages(
    pages_df: DataFrame,
    url: Column,
    landing_path: str,
    fetch: Fetch | None = None,
    max_connections: int | None = None,
    first_response_id: int = 0,
) -> DataFrame:
    """Send one request per row (``page_id``, ``codigo``) and write the results as a response log.

    The log is read back from ``landing_path``, so downstream actions never repeat a request; only
    task retries refetch pages. Timeouts and connection errors are recorded with a null status.
    ``max_connections`` limits concurrent requests and defaults to one per core.
    """
    fetch = fetch or http_fetch()
    response_schema = pa.schema(
        {
            "page_id": pa.int64(),
            "codigo": pa.string(),
            "micros": pa.int64(),
            "status": pa.int32(),
            "body": pa.string(),
        }
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                page["micros"] = time.time_ns() // 1000
                try:
                    page["status"], page["body"] = fetch(page["url"])
                except (OSError, HTTPException):
                    page["status"] = page["body"] = None
                # Bodies can be large, so yield each response before requesting the next.
                yield pa.RecordBatch.from_pylist([page], response_schema)

    max_connections = (
        max_connections or pages_df.sparkSession.sparkContext.defaultParallelism
    )
    responses_df = (
        pages_df.select("page_id", "codigo", url.alias("url"))
        .repartition(max_connections, "url")
        .mapInArrow(
            fetch_partition,
            "page_id bigint, codigo string, micros bigint, status int, body string",
        )
        .withColumns(
            {
                "response_id": F.monotonically_increasing_id() + first_response_id,
                "fetched_at": F.timestamp_micros("micros"),
            }
        )
    )
    return write_parquet(responses_df.select(*schemas.RESPONSES.names), landing_path)


def read_indicator_api(
    spark: SparkSession,
    base_url: str,
    codes: Sequence[str],
    landing_path: str,
    fetch: Fetch | None = None,
) -> DataFrame:
    """Download whole indicators, one request per code, and return the response log."""
    pages_df = create_literal_df(
        spark, list(enumerate(codes)), "page_id bigint, codigo string"
    )
    return fetch_pages(pages_df, indicator_url(base_url), landing_path, fetch)
