"""The stored request table: Parquet by ``request_date``, with a keyed upsert.

Each load writes the dates it changes, whole, below a new folder ``data/load=<name>``. A small
version file then lists which load holds each date, and readers follow the newest list. A merge
therefore appears at once, when its list is renamed into place: a run that stops earlier leaves
only folders that no list names, and readers and reruns never see them. Dates left without rows
are not listed. Of the dates that a merge does not touch, only keys are read.

Lists are numbered, and a merge publishes the number after the one that it read. Of two merges at the
same time the later one therefore finds its number taken, and is done again on the newer table.

Beside its rows each load stores their counts by date, status, complaint type, agency and borough, so
reports need not count the table again.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from civicflow.operators.merge import by_date, later_arrivals, merge_rows, touched_dates, with_stored
from civicflow.schema import ARRIVAL, STORED_COLUMNS, STORED_SCHEMA
from civicflow.session import prepare, work_dir

DATE = "request_date"
SUMMARY_COLUMNS = [DATE, "status", "complaint_type", "agency_name", "borough"]
# Stored rows also keep the arrival that they came from, if their load gave one.
FILE_SCHEMA = StructType(STORED_SCHEMA.fields + [StructField(c, LongType()) for c in ARRIVAL])
MERGE_ATTEMPTS = 10


class VersionTaken(RuntimeError):
    """Another writer has published a version since this one was read."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one entry."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created earlier in the same run."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


@dataclass
class MergeOutcome:
    """What an upsert did: rows submitted and the dates rewritten or dropped."""

    submitted: int
    rewritten: list[dt.date] = field(default_factory=list)
    dropped: list[dt.date] = field(default_factory=list)


class RequestTable:
    """A request table in the folder ``path``, with all its versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = prepare(spark)
        self.path = path.rstrip("/")

    def _names(self, folder: str) -> list[str]:
        p, fs = _hadoop_path(self.spark, f"{self.path}/{folder}")
        return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []

    def _versions(self) -> list[str]:
        return [name for name in self._names("versions") if name.endswith(".json")]

    def _newest(self) -> tuple[int, dict[str, str]]:
        """The newest version number, and its list: each date with rows, as text, and the load that holds it."""
        versions = self._versions()
        if not versions:
            return -1, {}
        p, fs = _hadoop_path(self.spark, f"{self.path}/versions/{versions[-1]}")
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(versions[-1].split(".")[0]), json.loads(text)

    def _loads(self) -> dict[str, str]:
        return self._newest()[1]

    def _publish(self, loads: dict[str, str], after: int) -> None:
        """Make ``loads`` the version after ``after``, by one rename."""
        draft, fs = _hadoop_path(self.spark, f"{self.path}/versions/{uuid.uuid4().hex}.draft")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(loads, sort_keys=True).encode()))
        stream.close()
        final, _ = _hadoop_path(self.spark, f"{self.path}/versions/{after + 1:012d}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            fs.delete(draft, False)
            raise VersionTaken(f"version {after + 1} of {self.path} is taken")

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write whole dates (rows that lie together by date), and their counts, below a new load folder;
        returns its part of the list."""
        load = f"v{uuid.uuid4().hex}"
        folder = f"{self.path}/data/load={load}"
        arrivals = [c if c in rows.columns else F.lit(None).cast("bigint").alias(c) for c in ARRIVAL]
        rows.select(*STORED_COLUMNS, *arrivals).write.partitionBy(DATE).option("compression", "zstd").parquet(folder)
        counts = self.spark.read.schema(FILE_SCHEMA).parquet(folder).groupBy(*SUMMARY_COLUMNS).agg(F.count(F.lit(1)).alias("requests"))
        counts.write.parquet(f"{self.path}/summaries/load={load}")
        names = self._names(f"data/load={load}")
        return {name.split("=", 1)[1]: load for name in names if name.startswith(f"{DATE}=")}

    def exists(self) -> bool:
        return bool(self._versions())

    def create(self) -> "RequestTable":
        """Create the table if absent; an existing table keeps its rows and schema."""
        if not self.exists():
            try:
                self._publish({}, -1)
            except VersionTaken:  # another writer has just created it
                pass
        return self

    def as_view(self, view: str = "service_requests") -> str:
        """Expose the table to ``spark.sql`` under a plain view name; returns the name."""
        self.read().createOrReplaceTempView(view)
        return view

    def newest_dates(self, n: int) -> list[dt.date]:
        """The ``n`` newest dates with rows, from the list alone (no data read)."""
        return sorted(map(dt.date.fromisoformat, self._loads()))[-n:] if n > 0 else []

    def read(self) -> DataFrame:
        """The newest version; a frame read earlier keeps showing its own."""
        return self._rows(self._loads()).select(*STORED_COLUMNS)

    def _rows(self, loads: dict[str, str]) -> DataFrame:
        folders = [f"{self.path}/data/load={load}/{DATE}={day}" for day, load in sorted(loads.items())]
        if not folders:
            return self.spark.createDataFrame([], FILE_SCHEMA)
        reader = self.spark.read.schema(FILE_SCHEMA).option("basePath", f"{self.path}/data")
        return reader.parquet(*folders).select(*FILE_SCHEMA.names)

    def summary(self) -> DataFrame:
        """Requests per date, status, complaint type, agency name and borough, as stored by the loads.

        The reports of ``civicflow.operators.analytics`` accept it in place of the rows.
        """
        loads = self._loads()
        if not loads:
            return self.read().groupBy(*SUMMARY_COLUMNS).agg(F.count(F.lit(1)).alias("requests"))
        folders = [f"{self.path}/summaries/load={load}" for load in sorted(set(loads.values()))]
        listed = self.spark.createDataFrame([(load, dt.date.fromisoformat(day)) for day, load in loads.items()], f"load STRING, {DATE} DATE")
        reader = self.spark.read.schema(f"{DATE} DATE, {' STRING, '.join(SUMMARY_COLUMNS[1:])} STRING, requests BIGINT, load STRING")
        counts = reader.option("basePath", f"{self.path}/summaries").parquet(*folders)
        return counts.join(listed, ["load", DATE], "left_semi").select(*SUMMARY_COLUMNS, "requests")

    def load_snapshot(self, snapshot: DataFrame) -> "RequestTable":
        """Replace the table's content with ``snapshot`` (rows with the stored columns).

        Fails with ``VersionTaken`` if another writer publishes meanwhile.
        """
        version, _ = self._newest()
        self._publish(self._write(by_date(snapshot)), version)
        return self

    def unused_loads(self) -> list[str]:
        """Load folders without any date in the newest list: replaced, or left by a run that
        stopped. They may be deleted once no reader of an older version is left."""
        used = {f"load={load}" for load in self._loads().values()}
        return [f"{self.path}/data/{name}" for name in self._names("data") if name not in used]

    def upsert(self, batch: DataFrame, run_ts: dt.datetime) -> MergeOutcome:
        """Merge a clean batch (one row per key) into the table by key.

        New keys are inserted with ``loaded_at = run_ts``; stored keys take all eleven non-key
        columns from the batch and keep their first ``loaded_at``; a key may move to another
        date. Replaying the same batch leaves the table unchanged. With the columns ``run_id`` and
        ``_seq`` in the batch, only rows that arrived after the stored ones are merged.
        """
        return Merge(self, batch, run_ts).publish()


class Merge:
    """An upsert in two steps: its changes are written at once, and take effect with ``publish``."""

    def __init__(self, table: RequestTable, batch: DataFrame, run_ts: dt.datetime):
        self.table, self.run_ts = table, run_ts
        self._prepare(batch)

    def _prepare(self, batch: DataFrame) -> None:
        table, spark = self.table, self.table.spark
        self.version, self.loads = table._newest()
        self.staging = work_dir(spark, "merge-staging")
        target = table._rows(self.loads)
        with_stored(batch, target).write.parquet(self.staging)
        self.placed = spark.read.parquet(self.staging)
        placed = later_arrivals(self.placed)
        self.outcome = MergeOutcome(placed.count())
        if not self.outcome.submitted:
            return
        touched = sorted(r[0] for r in touched_dates(placed).collect())
        written = table._write(merge_rows(target.where(F.col(DATE).isin(touched)), placed, self.run_ts))
        untouched = {day: load for day, load in self.loads.items() if dt.date.fromisoformat(day) not in touched}
        self.loads = untouched | written
        self.outcome.rewritten = sorted(map(dt.date.fromisoformat, written))
        self.outcome.dropped = [d for d in touched if d not in self.outcome.rewritten]

    def publish(self) -> MergeOutcome:
        """Make the merge visible. If another writer published since it was prepared, it is first
        prepared again on the newer table; after several such attempts ``VersionTaken`` is raised."""
        for attempt in range(MERGE_ATTEMPTS):
            try:
                if self.outcome.submitted:
                    self.table._publish(self.loads, self.version)
                break
            except VersionTaken:
                if attempt == MERGE_ATTEMPTS - 1:
                    raise
                staging = self.staging
                self._prepare(self.placed.drop("old_date", "old_loaded", "old_arrival"))
                remove_own_folder(self.table.spark, staging)
        remove_own_folder(self.table.spark, self.staging)
        return self.outcome


def write_metrics_csv(metrics: DataFrame, path: str) -> None:
    """Overwrite one CSV file (a single part) with a header, newest date first."""
    (
        metrics.orderBy(F.desc("request_date"))
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def snapshot_table(spark: SparkSession, snapshot: DataFrame, name: str) -> RequestTable:
    """A new request table under the shared working folder, loaded from ``snapshot``."""
    return RequestTable(spark, work_dir(spark, name)).load_snapshot(snapshot)


