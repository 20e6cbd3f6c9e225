"""The API page log: response bodies, their envelopes, the paging stop rule and the records.

A page body is a JSON array of records, or an object holding the array under ``results``,
``data`` or ``rows`` (the first of them that is an array wins, even an empty one). Bodies are
parsed once into ``VARIANT`` with ``try_parse_json``; a body that is not valid JSON parses to
null and is "malformed".

The stop rule needs the pages of a run in order. It runs on per-page statistics only (a few
numbers per page), never on the bodies, so the window over a run never moves payload bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.schema import REQUEST_FIELDS
from civicflow.session import staged

ENVELOPE_MEMBERS = ["results", "data", "rows"]
PAGE_CAP = 5
PAGE_ID = ["run_id", "page"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Pages with duplicate log entries (same run and page number) kept once."""
    return pages.dropDuplicates(PAGE_ID)


def _row_array(body: Column) -> Column:
    """The page's row array: the body itself if it is an array, else the first member of
    results, data, rows whose value is an array; null when there is none."""
    paths = ["$"] + [f"$.{m}" for m in ENVELOPE_MEMBERS]
    return F.coalesce(*[F.try_variant_get(body, p, "array<variant>") for p in paths])


def _is_object(element: Column) -> Column:
    return F.try_variant_get(element, "$", "map<string,variant>").isNotNull()


def _whole_json(payload: Column) -> Column:
    """The body as VARIANT, null unless all of it is one JSON value.

    The parser ignores text behind the first value. Inside an array that text breaks the array
    or adds elements to it.
    """
    framed = F.try_parse_json(F.concat(F.lit('[{"body":'), payload, F.lit("},0]")))
    whole = F.size(F.try_variant_get(framed, "$", "array<variant>")) == 2
    return F.when(whole, F.try_variant_get(framed, "$[0].body", "variant"))


def _objects(rows: Column) -> Column:
    return F.filter(F.coalesce(rows, F.array().cast("array<variant>")), _is_object)


def _parsed(pages: DataFrame) -> DataFrame:
    return (
        pages.withColumns({"_body": _whole_json(F.col("payload")), "body_chars": F.length("payload").cast("bigint")})
        .withColumn("_rows", _row_array(F.col("_body")))
        .withColumns({
            "malformed": F.col("_body").isNull(),
            "has_row_array": F.col("_rows").isNotNull(),
            "objects": _objects(F.col("_rows")),
        })
        .withColumn("object_rows", F.size("objects").cast("int"))
        .drop("_body", "_rows")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages with ``malformed``, ``has_row_array``, ``objects`` (the object elements,
    in body order) and ``object_rows``. The payload column is dropped."""
    return _parsed(distinct_pages(pages)).drop("payload")


def page_stats(pages: DataFrame) -> DataFrame:
    """The numbers of each distinct page, without its body.

    They are taken before copies of a page are removed, so that no body is shuffled.
    """
    cols = ["run_id", "feed", "page", "page_size", "fetched_at", "object_rows", "malformed", "has_row_array", "body_chars"]
    return distinct_pages(_parsed(pages).select(*cols))


def accept_pages(stats: DataFrame, cap: int | None = PAGE_CAP) -> DataFrame:
    """Adds ``accepted``: page p is taken when pages 1..p-1 were all taken and full (exactly
    page_size object rows, not malformed), page numbers have no gap, and p <= cap, if there is one.

    The run stops after the first short page, a malformed page, a gap or the cap.
    """
    run = Window.partitionBy("run_id").orderBy("page")
    before = run.rowsBetween(Window.unboundedPreceding, -1)
    full = (F.col("object_rows") == F.col("page_size")) & ~F.col("malformed")
    return stats.withColumns(
        {
            "_rank": F.row_number().over(run),
            "_breaks": F.coalesce(F.sum(F.when(full, 0).otherwise(1)).over(before), F.lit(0)),
        }
    ).withColumn(
        "accepted",
        (F.col("page") == F.col("_rank")) & (F.lit(True) if cap is None else F.col("page") <= cap) & (F.col("_breaks") == 0),
    ).drop("_rank", "_breaks")


def _capped(cap: int | None) -> Column:
    """True for a run whose last page under the cap is full, so that more records may be left."""
    if cap is None:
        return F.lit(False)
    full = (F.col("object_rows") == F.col("page_size")) & ~F.col("malformed")
    return F.coalesce(F.bool_or(F.col("accepted") & (F.col("page") == cap) & full), F.lit(False))


def paged_api_scan(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """The pages each logged pull accepts, with object-row counts (0 for a malformed page)."""
    stats = accept_pages(page_stats(pages), cap)
    return stats.where("accepted").select(
        "run_id",
        "feed",
        "page",
        F.when(F.col("malformed"), F.lit(0)).otherwise(F.col("object_rows")).alias("object_rows"),
        "malformed",
    )


def api_page_audit(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Per pull: pages logged and accepted, records accepted, capped and aborted flags."""
    stats = accept_pages(page_stats(pages), cap)
    accepted = F.col("accepted")
    per_run = stats.groupBy("run_id").agg(
        F.first("feed").alias("feed"),
        F.count(F.lit(1)).cast("int").alias("pages_logged"),
        F.count_if(accepted).cast("int").alias("pages_accepted"),
        F.sum(F.when(accepted & ~F.col("malformed"), F.col("object_rows")).otherwise(0)).cast("bigint").alias("_records"),
        _capped(cap).alias("capped"),
        F.coalesce(F.bool_or(accepted & F.col("malformed")), F.lit(False)).alias("aborted"),
    )
    return per_run.select(
        "run_id",
        "feed",
        "pages_logged",
        "pages_accepted",
        F.when(F.col("aborted"), F.lit(0).cast("bigint")).otherwise(F.col("_records")).alias("records"),
        "capped",
        "aborted",
        (F.col("pages_logged") - F.col("pages_accepted")).alias("ignored_pages"),
    )


def bad_pages(pages: DataFrame) -> DataFrame:
    """Bodies that are not valid JSON ('malformed') or hold no row array ('no_row_array')."""
    reason = F.when(F.col("malformed"), F.lit("malformed")).when(
        ~F.col("has_row_array"), F.lit("no_row_array")
    )
    return page_stats(pages).select("run_id", "feed", "page", reason.alias("reason"), "body_chars").where(
        F.col("reason").isNotNull()
    )


def unwrap_envelope(pages: DataFrame) -> DataFrame:
    """Every object row of every distinct page, in body order, as JSON text."""
    parsed = parse_pages(pages)
    return parsed.select(
        "run_id", "page", F.posexplode("objects").alias("position", "_record")
    ).select("run_id", "page", "position", F.to_json("_record").alias("record"))


# What stands before a number outside strings, and the number. Strings are skipped whole.
BARE_NUMBER = r'(?s)\G([^"0-9-]*+(?:"(?:[^"\\]++|\\.)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def _with_written_numbers(pages: DataFrame) -> DataFrame:
    """Placed pages with ``records``: each object and, where the body has numbers outside strings,
    the same object with these numbers as text (``written``), since parsing changes 40.50 to 40.5."""
    quoted = F.regexp_replace("payload", BARE_NUMBER, '$1"$2"')
    texts = _objects(F.when(quoted != F.col("payload"), _row_array(_whole_json(quoted))))
    # The shorter array is filled with nulls. A lambda would parse the body again for each record.
    return _parsed(pages).select("run_id", "page", "_offset", "objects", texts.alias("written")).select(
        "run_id", "page", "_offset", F.arrays_zip("objects", "written").alias("records")
    )


def _field(record: Column, written: Column, name: str) -> Column:
    """A record member as text: strings as decoded, numbers as written, others as JSON, absent as null."""
    path = f"$.{name}"
    kind = F.schema_of_variant(F.try_variant_get(record, path, "variant"))
    number = written.isNotNull() & kind.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(number, F.try_variant_get(written, path, "string")).otherwise(F.try_variant_get(record, path, "string"))


def _page_offsets(stats: DataFrame) -> DataFrame:
    """Per page, the number of object rows on earlier pages of the same run."""
    run = Window.partitionBy("run_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    return stats.withColumn("_offset", F.coalesce(F.sum("object_rows").over(run), F.lit(0)).cast("bigint"))


def records_of(pages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Explode the pages that have an offset into records with ``_seq`` = page offset + position in the page.

    A page that is logged twice gives its records twice, since telling copies apart here would move every
    body. They are equal in run and ``_seq``.
    """
    placed = _with_written_numbers(pages.join(offsets.select("run_id", "page", "_offset"), PAGE_ID))
    # For a plain explode Spark adds a filter on empty arrays and moves it before the join, where it would
    # parse the bodies of all pages.
    exploded = placed.select(
        "run_id", "page", "_offset", F.posexplode_outer("records").alias("position", "_record")
    ).where(F.col("position").isNotNull())
    return exploded.select(
        "run_id",
        "page",
        (F.col("_offset") + F.col("position")).alias("_seq"),
        *[_field(F.col("_record.objects"), F.col("_record.written"), c).alias(c) for c in REQUEST_FIELDS],
    )


def raw_record_scan(pages: DataFrame) -> DataFrame:
    """Every logged record (all distinct pages, no stop rule) as an all-string row."""
    return records_of(distinct_pages(pages), _page_offsets(page_stats(pages)))


def landed_records(pages: DataFrame, cap: int | None = PAGE_CAP, copies: bool = False) -> tuple[DataFrame, DataFrame]:
    """Records each pull lands, and the landed runs.

    Pages are accepted by the stop rule; a run with a malformed accepted page lands nothing.
    A run's date is the UTC date of its earliest fetch; where several runs share a feed and
    date, only the highest run lands (a same-day rerun replaces the day), even with no rows.
    Returns (records with run_id, feed, run_date, _seq and the twelve fields; runs with
    run_id, feed, run_date, capped and aborted, as in ``api_page_audit``). With ``copies``, the records of
    a page that is logged twice come twice, and no body is moved; ``write_raw_layer`` can land them once.
    """
    # Per-page numbers are a few values per page; staging them avoids reparsing every body for
    # each of the small frames derived from them. Runs and offsets are staged too, so that Spark knows how
    # small they are and takes them to the bodies, not the bodies to them.
    stats = staged(accept_pages(page_stats(pages), cap), "page-stats")
    runs = stats.groupBy("run_id").agg(
        F.first("feed").alias("feed"),
        F.to_date(F.min("fetched_at")).alias("run_date"),
        _capped(cap).alias("capped"),
        F.coalesce(F.bool_or(F.col("accepted") & F.col("malformed")), F.lit(False)).alias("aborted"),
    )
    latest = runs.groupBy("feed", "run_date").agg(F.max("run_id").alias("run_id"))
    runs = staged(runs.join(latest, ["feed", "run_date", "run_id"], "left_semi"), "landed-runs")
    landing = runs.where(~F.col("aborted")).select("run_id", "feed", "run_date")
    accepted = stats.where("accepted").join(landing.select("run_id"), "run_id", "left_semi")
    offsets = staged(_page_offsets(accepted).select(*PAGE_ID, "_offset"), "page-offsets")
    # The inner join with the accepted pages' offsets keeps only accepted pages.
    records = records_of(pages if copies else distinct_pages(pages), offsets)
    records = records.join(landing, "run_id")
    cols = ["run_id", "feed", "run_date", "_seq"] + REQUEST_FIELDS
    return records.select(*cols), runs.select("run_id", "feed", "run_date", "capped", "aborted")


def api_field_drift(pages: DataFrame) -> DataFrame:
    """Per pull and field, how many records have it, hold null there, or hold something but text.

    Every record gives one row to each of the twelve requested fields, sent or not, so their row
    count is the pull's number of records.
    """
    def described(members: Column) -> Column:
        def about(name: Column) -> Column:
            value = F.element_at(members, name)
            null = F.coalesce(F.is_variant_null(value), F.lit(True))
            return F.struct(
                name.alias("field"),
                F.map_contains_key(members, name).alias("sent"),
                null.alias("null"),
                (~null & (F.schema_of_variant(value) != "STRING")).alias("other"),
            )

        return F.transform(F.array_union(F.map_keys(members), F.lit(REQUEST_FIELDS)), about)

    records = parse_pages(pages).select("run_id", "feed", F.explode("objects").alias("record")).select(
        "run_id", "feed", F.try_variant_get("record", "$", "map<string,variant>").alias("members")
    )
    counts = records.select("run_id", "feed", F.inline(described(F.col("members")))).groupBy("run_id", "field").agg(
        F.first("feed").alias("feed"),
        F.count(F.lit(1)).alias("n"),
        F.count_if("sent").alias("present"),
        F.count_if(F.col("sent") & F.col("null")).alias("nulls"),
        F.count_if("other").alias("non_text"),
    )
    return counts.select(
        "run_id", "feed", "field", F.col("field").isin(REQUEST_FIELDS).alias("requested"),
        F.max("n").over(Window.partitionBy("run_id")).alias("records"), "present", "nulls", "non_text",
    )


# SQL (DuckDB dialect, over a view named api_pages) stating what the page-log jobs return.
_ROW_ARRAY_SQL = (
    "CASE WHEN NOT json_valid(payload) THEN NULL "
    "WHEN json_type(payload) = 'ARRAY' THEN payload::JSON "
    + " ".join(
        f"WHEN json_type(payload) = 'OBJECT' AND json_type(payload, '$.{m}') = 'ARRAY' "
        f"THEN json_extract(payload, '$.{m}')"
        for m in ENVELOPE_MEMBERS
    )
    + " END"
)

_PARSED_SQL = (
    "SELECT run_id, feed, page, page_size, fetched_at, length(payload) AS body_chars, "
    "NOT json_valid(payload) AS malformed, rows_json IS NOT NULL AS has_row_array, "
    "coalesce(list_filter(json_extract(rows_json, '$[*]'), lambda x: json_type(x) = 'OBJECT'), []) AS objects "
    f"FROM (SELECT *, {_ROW_ARRAY_SQL} AS rows_json FROM (SELECT DISTINCT * FROM api_pages))"
)

_ACCEPTED_SQL = (
    "SELECT *, page = row_number() OVER w AND page <= 5 AND "
    "coalesce(sum(CASE WHEN object_rows = page_size AND NOT malformed THEN 0 ELSE 1 END) OVER ("
    "PARTITION BY run_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS accepted "
    f"FROM (SELECT *, CAST(len(objects) AS INTEGER) AS object_rows FROM ({_PARSED_SQL})) "
    "WINDOW w AS (PARTITION BY run_id ORDER BY page)"
)

PAGED_API_SCAN_SQL = (
    "SELECT run_id, feed, page, CASE WHEN malformed THEN 0 ELSE object_rows END AS object_rows, malformed "
    f"FROM ({_ACCEPTED_SQL}) WHERE accepted"
)

BAD_PAGES_SQL = (
    "SELECT run_id, feed, page, CASE WHEN malformed THEN 'malformed' ELSE 'no_row_array' END AS reason, "
    f"CAST(body_chars AS BIGINT) AS body_chars FROM ({_PARSED_SQL}) WHERE malformed OR NOT has_row_array"
)

API_PAGE_AUDIT_SQL = (
    "SELECT run_id, any_value(feed) AS feed, CAST(count(*) AS INTEGER) AS pages_logged, "
    "CAST(count(*) FILTER (WHERE accepted) AS INTEGER) AS pages_accepted, "
    "CASE WHEN bool_or(accepted AND malformed) THEN 0 ELSE "
    "CAST(coalesce(sum(object_rows) FILTER (WHERE accepted AND NOT malformed), 0) AS BIGINT) END AS records, "
    "coalesce(bool_or(accepted AND page = 5 AND NOT malformed AND object_rows = page_size), false) AS capped, "
    "coalesce(bool_or(accepted AND malformed), false) AS aborted, "
    "CAST(count(*) - count(*) FILTER (WHERE accepted) AS INTEGER) AS ignored_pages "
    f"FROM ({_ACCEPTED_SQL}) GROUP BY run_id"
)

_FIELD_LIST = ", ".join(f"json_extract_string(rec, '$.{c}') AS {c}" for c in REQUEST_FIELDS)

RAW_RECORD_SCAN_SQL = (
    f"SELECT run_id, page, CAST(page_offset + position AS BIGINT) AS _seq, {_FIELD_LIST} FROM ("
    "SELECT run_id, page, unnest(objects) AS rec, unnest(range(len(objects))) AS position, "
    "coalesce(sum(len(objects)) OVER (PARTITION BY run_id ORDER BY page "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS page_offset "
    f"FROM ({_PARSED_SQL}))"
)

API_FIELD_DRIFT_SQL = (
    "WITH records AS (SELECT run_id, feed, unnest(objects) AS record "
    f"FROM ({_PARSED_SQL})), "
    "runs AS (SELECT run_id, any_value(feed) AS feed, count(*) AS records FROM records GROUP BY run_id), "
    "members AS (SELECT run_id, field, json_type(json_extract(record, '$.\"' || field || '\"')) AS kind "
    "FROM (SELECT run_id, record, unnest(list_distinct(json_keys(record))) AS field FROM records)), "
    "counts AS (SELECT run_id, field, count(*) AS present, count(*) FILTER (WHERE kind = 'NULL') AS nulls, "
    "count(*) FILTER (WHERE kind NOT IN ('NULL', 'VARCHAR')) AS non_text FROM members GROUP BY run_id, field), "
    f"asked AS (SELECT unnest({REQUEST_FIELDS}) AS field), "
    "names AS (SELECT run_id, field FROM runs, asked UNION SELECT run_id, field FROM counts) "
    "SELECT n.run_id, r.feed, n.field, n.field IN (SELECT field FROM asked) AS requested, r.records, "
    "coalesce(c.present, 0) AS present, coalesce(c.nulls, 0) AS nulls, coalesce(c.non_text, 0) AS non_text "
    "FROM names n JOIN runs r ON n.run_id = r.run_id "
    "LEFT JOIN counts c ON n.run_id = c.run_id AND n.field = c.field"
)
