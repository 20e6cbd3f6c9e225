"""The main text of web pages, found with a wrapper for each site.

Every page takes part in the wrapper of its host. Each task first joins its own pages of a host into
one wrapper, and these are joined a bounded number at a time, so a host with a large share of all
pages needs no large task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.taskcontext import TaskContext

from civicflow.llm.page_tokens import Token, read_page
from civicflow.llm.page_wrappers import AROUND, expression, judge, levels, merge, page_wrapper
from civicflow.llm.staging import stage

HOSTS_AT_ONCE = 1_000  # hosts whose wrappers a task holds before it passes them on
JOINED_AT_ONCE = 64  # tasks whose wrappers are joined in one step
WRAPPERS = "host STRING, part BIGINT, wrapper BINARY"


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _first_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, found = TaskContext.get().partitionId(), {}

    def passed_on() -> pa.RecordBatch:
        rows = [pa.array(list(found), pa.string()), pa.array([part] * len(found), pa.int64()),
                pa.array([pickle.dumps(w) for w in found.values()], pa.binary())]
        return pa.RecordBatch.from_arrays(rows, names=["host", "part", "wrapper"])

    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = _without_blocks(page_wrapper(read_page(html)[0]))
            found[host] = merge([found[host], page]) if host in found else page
            if len(found) >= HOSTS_AT_ONCE:
                yield passed_on()
                found.clear()
    yield passed_on()


def _without_blocks(token: Token) -> Token:
    token.blocks = []
    for child in token.children:
        _without_blocks(child)
    return token


def _joined(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    ordered = rows.sort_values(["part", "wrapper"])["wrapper"]
    return pd.DataFrame({"host": [key[0]], "part": [key[1]], "wrapper": [pickle.dumps(merge(map(pickle.loads, ordered)))]})


def site_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """host and wrapper (pickled tokens), from all pages that have a host and a body."""
    named = pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html")).dropna()
    wrappers = stage(named.mapInArrow(_first_wrappers, WRAPPERS), "page-wrappers")
    last = wrappers.agg(F.max("part")).first()[0] or 0
    while True:
        last //= JOINED_AT_ONCE
        group = F.floor(F.col("part") / JOINED_AT_ONCE).alias("group")
        wrappers = wrappers.groupBy("host", group).applyInPandas(_joined, WRAPPERS)
        if not last:
            return wrappers.select("host", "wrapper")


def wrapper_expression(wrapper: Column) -> Column:
    """A wrapper as a regular expression over tags, to read or to compare."""
    return F.udf(lambda w: expression(pickle.loads(w)), StringType())(wrapper)


@lru_cache(maxsize=256)
def _judged(wrapper: bytes) -> Token:
    token = pickle.loads(wrapper)
    return judge(token, token.chars)


def main_text(html: str | None, wrapper: bytes | None) -> str:
    """A page's blocks of text on the best level that the page has, joined by empty lines."""
    if not html:
        return ""
    page, texts = read_page(html)
    level = levels(page_wrapper(page), _judged(wrapper) if wrapper else None)
    best = max(level.values(), default=AROUND)
    return "" if best == AROUND else "\n\n".join(text for i, text in enumerate(texts) if level[i] == best)


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Adds ``text``: each page's article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and comments.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by an empty line. A page without a host is judged by itself. A null or empty page, or one
    without an article, gives an empty text. Rows that repeat are kept, and so are all other columns.
    """

    def extract(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for bodies, wrappers in columns:
            yield pa.array([main_text(h, w) for h, w in zip(bodies.to_pylist(), wrappers.to_pylist())], pa.string())

    known = site_wrappers(pages, url, html).select(F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper"))
    found = pages.join(known, host_of(F.col(url)) == F.col("_host"), "left")
    return found.withColumn("text", F.arrow_udf(extract, "string")(html, "_wrapper")).drop("_host", "_wrapper")
