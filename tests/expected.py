"""Reading expected results with DuckDB."""

from __future__ import annotations

import os

import duckdb


def duck(folder: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL over the folder's tables, registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("stored_requests", "raw_requests", "api_pages", "history_pages", "load_state"):
        if os.path.exists(f"{folder}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
