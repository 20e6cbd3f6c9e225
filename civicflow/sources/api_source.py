"""Live pulls from the paged service-request API, as a Spark Python data source.

``spark.read.format("civicflow_api")`` fetches the pages of one pull in parallel: each page is
an input partition, so the requests run on executors, not on the driver. Each request asks
for the twelve request fields of rows created strictly after the feed's mark, in creation
order (then key, so pages never overlap), ``LIMIT page_size OFFSET (page - 1) * page_size``.
The paging stop rule (discard pages after the first short one) is applied afterwards on the
fetched pages by ``civicflow.sources.pages.accept_pages``, exactly as for logged pulls.

``spark.read.format("civicflow_feeds")`` pulls many feeds in one job, one input partition for each
feed. It asks for one page after another until a page is short, however many there are. A feed that
keeps failing gives a row with its error instead of failing the job.

``spark.readStream.format("civicflow_live")`` reads many feeds as a stream. Its offset is the next
request: for each feed the mark, the first page and how many pages. ``civicflow.streaming.live_stream``
moves it on once a micro-batch has been merged.

Transports: ``http`` (default) POSTs with ``urllib``; an HTTP error fails the task with no
retry of its own (Spark's task retry applies) and the token never appears in error text.
``files`` reads ``page-<n>.json`` from a folder that all executors reach, to replay recorded responses;
``{mark}`` in the folder's name stands for the mark, without colons.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from itertools import count, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from civicflow.schema import REQUEST_FIELDS
from civicflow.sources.pages import ENVELOPE_MEMBERS

FORMAT = "civicflow_api"
FEEDS_FORMAT = "civicflow_feeds"
LIVE_FORMAT = "civicflow_live"
DEFAULT_PAGE_SIZE = 50_000
DEFAULT_MAX_PAGES = 5
DEFAULT_TIMEOUT_SEC = 60
DEFAULT_ATTEMPTS = 3
DEFAULT_PAUSE_SEC = 1.0
PULLED = pa.schema([
    ("run_id", pa.int64()), ("feed", pa.string()), ("page", pa.int32()), ("page_size", pa.int32()),
    ("fetched_at", pa.timestamp("us", "UTC")), ("payload", pa.string()), ("error", pa.string()),
])


def page_query(mark_literal: str, page: int, page_size: int) -> str:
    """The API query text of one page (``page`` counts from 1)."""
    offset = (page - 1) * page_size
    return (
        f"SELECT {','.join(REQUEST_FIELDS)} WHERE created_date > '{mark_literal}' "
        f"ORDER BY created_date ASC, unique_key ASC LIMIT {page_size} OFFSET {offset}"
    )


def page_request(options: dict, page: int) -> dict:
    """URL parameters, headers and JSON body of one page request."""
    page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
    params = {"pageNumber": page, "pageSize": page_size}
    headers = {"Content-Type": "application/json"}
    token = options.get("app_token")
    if token:
        params["app_token"] = token
        headers["X-App-Token"] = token
    body = {"query": page_query(options["mark"], page, page_size)}
    return {"params": params, "headers": headers, "body": body}


def _fetch_http(options: dict, page: int) -> str:
    req = page_request(options, page)
    url = options["endpoint"] + "?" + urllib.parse.urlencode(req["params"])
    request = urllib.request.Request(
        url, data=json.dumps(req["body"]).encode(), headers=req["headers"], method="POST"
    )
    timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SEC))
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        raise RuntimeError(f"page {page} of {options['endpoint']} failed with HTTP {err.code}") from None


def _fetch_file(options: dict, page: int) -> str | None:
    store, folder = fs.FileSystem.from_uri(options["folder"].replace("{mark}", options.get("mark", "").replace(":", "")))
    path = f"{folder}/page-{page}.json"
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return None
    with store.open_input_stream(path) as stream:
        return stream.read().decode("utf-8")


def _fetch(options: dict, page: int) -> str | None:
    transport = options.get("transport", "http")
    if transport not in ("http", "files"):
        raise ValueError(f"unknown transport {transport}")
    return _fetch_file(options, page) if transport == "files" else _fetch_http(options, page)


def is_full(body: str, page_size: int) -> bool:
    """True when a page holds exactly ``page_size`` records, so another page may follow."""
    try:
        found = json.loads(body)
    except ValueError:
        return False
    if isinstance(found, dict):
        found = next((found[m] for m in ENVELOPE_MEMBERS if isinstance(found.get(m), list)), [])
    return isinstance(found, list) and sum(isinstance(r, dict) for r in found) == page_size


class _Page(InputPartition):
    def __init__(self, page: int):
        self.page = page


class _PageReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self) -> list[InputPartition]:
        pages = int(self.options.get("max_pages", DEFAULT_MAX_PAGES))
        first = int(self.options.get("first_page", 1))
        return [_Page(p) for p in range(first, first + pages)]

    def read(self, partition: _Page) -> Iterator[tuple]:
        body = _fetch(self.options, partition.page)
        if body is not None:
            yield (partition.page, body, dt.datetime.now(dt.timezone.utc))


class ServiceRequestApi(DataSource):
    """Options: ``mark`` (zoneless UTC literal), ``endpoint`` or ``folder``, ``transport``
    (``http`` or ``files``), ``page_size``, ``first_page``, ``max_pages``, ``app_token``, ``timeout``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "page INT, payload STRING, fetched_at TIMESTAMP"

    def reader(self, schema) -> DataSourceReader:
        return _PageReader(dict(self.options))


class _Pull(InputPartition):
    def __init__(self, pull: dict):
        self.pull = pull


class _FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self) -> list[InputPartition]:
        return [_Pull(pull) for pull in json.loads(self.options["pulls"])]

    def read(self, partition: _Pull) -> Iterator[pa.RecordBatch]:
        options = {k: v for k, v in self.options.items() if k != "pulls"} | partition.pull
        return _pull(options, count(1))


def _pull(options: dict, pages: Iterator[int]) -> Iterator[pa.RecordBatch]:
    """The answers to one feed's page requests, until a page is short or a request fails."""
    page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))

    def row(page: int | None, body: str | None, error: str | None) -> pa.RecordBatch:
        now = dt.datetime.now(dt.timezone.utc)
        return pa.RecordBatch.from_pylist([{"run_id": options["run_id"], "feed": options["feed"], "page": page, "page_size": page_size,
                                            "fetched_at": now, "payload": body, "error": error}], PULLED)

    for page in pages:
        try:
            body = _fetch_again(options, page)
        except Exception as error:  # whatever a service does must not stop the other feeds
            yield row(None, None, f"page {page}: {type(error).__name__}")
            return
        if body is None:
            if page == 1:
                yield row(None, None, "page 1: no answer")
            return
        yield row(page, body, None)  # one page at a time, so a long pull needs no more memory
        if not is_full(body, page_size):
            return


def _fetch_again(options: dict, page: int) -> str | None:
    """One page, asked for a few times if the service fails."""
    attempts = int(options.get("attempts", DEFAULT_ATTEMPTS))
    for attempt in range(1, attempts + 1):
        try:
            return _fetch(options, page)
        except (OSError, RuntimeError):
            if attempt == attempts:
                raise
            time.sleep(float(options.get("pause", DEFAULT_PAUSE_SEC)) * attempt)


class ServiceRequestFeeds(DataSource):
    """Options: ``pulls`` (a JSON list of objects with ``run_id``, ``feed``, ``mark`` and any other
    options of that feed), ``attempts`` for each page, ``pause`` in seconds between them, and those of
    ``civicflow_api`` but for ``max_pages``."""

    @classmethod
    def name(cls) -> str:
        return FEEDS_FORMAT

    def schema(self) -> str:
        return "run_id BIGINT, feed STRING, page INT, page_size INT, fetched_at TIMESTAMP, payload STRING, error STRING"

    def reader(self, schema) -> DataSourceReader:
        return _FeedReader(dict(self.options))


class _LiveReader(DataSourceStreamReader):
    """The offset holds the whole next request, so a replayed micro-batch asks for the same pages."""

    def __init__(self, options: dict):
        self.options = options

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return read_json(self.options["request"])["next"]

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        sources = json.loads(self.options["sources"])
        return [_Pull({"feed": feed, **asked, **sources.get(feed, {})}) for feed, asked in sorted(end["feeds"].items())]

    def read(self, partition: _Pull) -> Iterator[pa.RecordBatch]:
        options = {k: v for k, v in self.options.items() if k not in ("sources", "request")} | partition.pull
        return _pull(options, islice(count(options["page"]), options["pages"]))


class LiveRequests(DataSource):
    """Options: ``request`` (the file that holds the next request), ``sources`` (a JSON object with the
    options of each feed, such as ``endpoint``), and those of ``civicflow_feeds`` but for ``pulls``."""

    @classmethod
    def name(cls) -> str:
        return LIVE_FORMAT

    def schema(self) -> str:
        return ServiceRequestFeeds.schema(self)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _LiveReader(dict(self.options))


def read_json(uri: str) -> dict | None:
    """The JSON object in a file, or None if there is no such file."""
    store, path = fs.FileSystem.from_uri(uri)
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return None
    with store.open_input_stream(path) as stream:
        return json.loads(stream.read())


def write_json(uri: str, value: dict) -> None:
    """Replace the file by one rename, so readers see the old value or the new one."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(f"{path}.draft") as stream:
        stream.write(json.dumps(value).encode())
    store.move(f"{path}.draft", path)


def pull_all(spark: SparkSession, pulls: list[dict], page_size: int = DEFAULT_PAGE_SIZE, **options: str) -> DataFrame:
    """The pages of many pulls as page-log rows, with ``error`` set in the row of a pull that failed."""
    spark.dataSource.register(ServiceRequestFeeds)
    reader = spark.read.format(FEEDS_FORMAT).option("pulls", json.dumps(pulls)).option("page_size", page_size)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def pull_pages(
    spark: SparkSession,
    feed: str,
    run_id: int,
    mark_literal: str,
    page_size: int = DEFAULT_PAGE_SIZE,
    max_pages: int = DEFAULT_MAX_PAGES,
    **options: str,
) -> DataFrame:
    """One pull of one feed as page-log rows (run_id, feed, page, page_size, fetched_at,
    payload), ready for ``accept_pages`` and ``landed_records``."""
    spark.dataSource.register(ServiceRequestApi)
    reader = spark.read.format(FORMAT).option("mark", mark_literal).option("page_size", page_size)
    reader = reader.option("max_pages", max_pages)
    for key, value in options.items():
        reader = reader.option(key, value)
    pages = reader.load()
    return pages.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(feed).alias("feed"),
        "page",
        F.lit(page_size).cast("int").alias("page_size"),
        "fetched_at",
        "payload",
    )
