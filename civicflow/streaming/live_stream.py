"""The live service as a stream: every feed goes on where it stopped, and each micro-batch is merged.

A small file holds the next request: for each feed its mark, the next page and the number of pages. It is the
stream's offset. A micro-batch asks for these pages on the executors, keeps the answers, merges their records
and saves marks; only then does the file move on. So

* a stop before that leaves the request as it is, and the micro-batch comes again with the same pages. The
  table keeps the arrival of each row, so merging them again changes nothing;
* pages of finished micro-batches are never asked for again;
* a feed whose request fails, or answers with text that is no JSON, keeps its place, and is asked again when the
  stream is started the next time. The other feeds go on.

A feed keeps one mark until its answers end with a short page. Its saved mark then moves to the newest
creation time among them. Moving it between two pages would skip records created at the same time.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import clean, marks
from civicflow.plans.live import FEEDS_PER_SECOND
from civicflow.plans.state import MarkStore
from civicflow.schema import ARRIVAL, REQUEST_FIELDS
from civicflow.session import prepare, staged
from civicflow.sources.api_source import DEFAULT_PAGE_SIZE, LIVE_FORMAT, LiveRequests, read_json, write_json
from civicflow.sources.pages import page_stats, records_of
from civicflow.streaming.raw_stream import StopStream, StreamPaths, apply_batch
from civicflow.tables import RequestTable

PAGES_PER_BATCH = 20
log = logging.getLogger(__name__)


class LiveStream:
    """A stream of the live service into ``table``, with its state below ``root``.

    ``sources`` has the source options of each feed, such as ``endpoint`` and ``app_token``.
    """

    def __init__(
        self, spark: SparkSession, root: str, table: RequestTable, store: MarkStore, sources: dict[str, dict[str, str]],
        page_size: int = DEFAULT_PAGE_SIZE, pages_per_batch: int = PAGES_PER_BATCH,
    ):
        self.spark, self.table, self.store, self.sources = prepare(spark), table, store, sources
        self.root, self.paths = root, StreamPaths(root)
        self.page_size, self.pages_per_batch = page_size, pages_per_batch
        self.request = f"{root}/next_request.json"

    def _open(self, run_ts: dt.datetime) -> None:
        """Set the first request, unless an earlier stream stopped before its answers ended."""
        last = read_json(self.request) or {"next": {"number": 0}, "kept": {}, "open": False}
        if last["open"]:
            return
        named = self.spark.createDataFrame([(f,) for f in self.sources], "feed STRING")
        current = marks.with_defaults(self.store.read(), named, run_ts)
        literals = dict(current.select("feed", F.date_format("watermark", marks.LITERAL_FORMAT)).collect())
        # Pulls are numbered by time and then by feed name, which is their arrival order.
        first = int(marks.utc(run_ts).timestamp()) * FEEDS_PER_SECOND
        feeds = {
            feed: last["kept"].get(feed) or {
                "run_id": first + place, "mark": literals[feed], "page": 1, "pages": self.pages_per_batch, "newest": None,
            }
            for place, feed in enumerate(sorted(self.sources))
        }
        write_json(self.request, {"next": {"number": last["next"]["number"] + 1, "feeds": feeds}, "kept": {}, "open": bool(feeds)})

    def _merge(self, answers: DataFrame, batch_id: int, run_ts: dt.datetime, stop: bool) -> None:
        log_path = f"{self.root}/page_log/batch_id={batch_id}"
        answers.write.mode("overwrite").parquet(log_path)  # the only action on the stream, so pages are asked for once
        answers = self.spark.read.schema(answers.schema).parquet(log_path)
        stats = staged(page_stats(answers.where("error IS NULL")), "page-stats")
        full = ~F.col("malformed") & (F.col("object_rows") == F.col("page_size"))
        failed = {r.run_id: r.error for r in answers.where("error IS NOT NULL").select("run_id", "error").collect()}
        seen = stats.groupBy("run_id").agg(F.min("page").alias("page"), F.count_if(full).alias("full"), F.bool_or("malformed").alias("malformed"))
        seen = {r.run_id: r for r in seen.collect()}
        failed |= {run: "an answer is no JSON" for run, r in seen.items() if r.malformed and run not in failed}

        good = answers.where(~F.col("run_id").isin(list(failed)))
        offsets = stats.select("run_id", "page", (F.col("page").cast("bigint") * F.col("page_size")).alias("_offset"))
        feeds = answers.select("run_id", "feed").distinct()
        landed = f"{self.root}/landed/batch_id={batch_id}"
        records_of(good.drop("error"), offsets).join(F.broadcast(feeds), "run_id").select("feed", *ARRIVAL, *REQUEST_FIELDS).write.mode(
            "overwrite"
        ).parquet(landed)
        records = self.spark.read.parquet(landed)
        apply_batch(self.spark, records, batch_id, self.table, self.paths, run_ts, crash_after_merge=stop)

        complete = clean.drop_incomplete(clean.coerce_fields(clean.conform_schema(records, keep=["run_id"])))
        newest = dict(complete.groupBy("run_id").agg(F.date_format(F.max("created_date"), marks.LITERAL_FORMAT)).collect())
        self._move_on(seen, failed, newest, run_ts)

    def _move_on(self, seen: dict, failed: dict[int, str], newest: dict[int, str], run_ts: dt.datetime) -> None:
        """Save the marks of feeds whose answers have ended, then the next request of the others."""
        state = read_json(self.request)
        asked, kept, ended = {}, state["kept"], []
        for feed, entry in state["next"]["feeds"].items():
            run = entry["run_id"]
            if run in failed:
                log.error("feed %s could not be read: %s", feed, failed[run])
                kept[feed] = entry
            elif run in seen and seen[run].page != entry["page"]:
                return  # the request had already moved on before this micro-batch came again
            else:
                last = max(filter(None, (entry["newest"], newest.get(run))), default=None)
                if run in seen and seen[run].full == entry["pages"]:
                    asked[feed] = entry | {"page": entry["page"] + entry["pages"], "newest": last}
                elif last:
                    ended.append((feed, last))
        if ended:
            reached = self.spark.createDataFrame(ended, "feed STRING, reached STRING")
            later = F.greatest("watermark", F.to_timestamp("reached"))
            self.store.save(self.store.read().join(reached, "feed", "full").select("feed", later.alias("watermark")), run_ts)
        # Without another request the old one stays in place, which tells Spark that nothing new has come.
        following = {"number": state["next"]["number"] + 1, "feeds": asked} if asked else state["next"]
        write_json(self.request, {"next": following, "kept": kept, "open": bool(asked)})

    def run(self, run_ts: dt.datetime, stop_in_batch: int | None = None) -> RequestTable:
        """Read and merge until no feed has anything newer; returns the table.

        New keys get ``loaded_at = run_ts``. ``stop_in_batch`` stops that micro-batch after its merge, as a
        crash would; the stream then ends with ``StopStream``.
        """
        self.table.create()
        self._open(run_ts)
        self.spark.dataSource.register(LiveRequests)
        source = (
            self.spark.readStream.format(LIVE_FORMAT).option("request", self.request)
            .option("sources", json.dumps(self.sources)).option("page_size", self.page_size).load()
        )

        def each_batch(answers: DataFrame, batch_id: int) -> None:
            self._merge(answers, batch_id, run_ts, batch_id == stop_in_batch)

        query = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", self.paths.checkpoint).start()
        try:
            query.processAllAvailable()
        except StreamingQueryException as error:
            if stop_in_batch is None or "stopped in micro-batch" not in str(error):
                raise
            raise StopStream(str(error)) from None
        finally:
            query.stop()
        return self.table
