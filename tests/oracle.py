"""Comparison of a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

PROJECT_TABLES = ["candidate_roster", "voter_registry", "profile_pages", "vote_messages", "tally_feed",
                  "timed_tally_feed"]


def duckdb_over(tables_dir: str, tables: list[str] | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables or PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def differences(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Rows only one side has (order ignored); empty when both agree."""
    cols = spark_df.columns
    got = normalized(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols], (rel.columns, cols)
    want = normalized(rel.fetchall())
    if got == want:
        return []
    from collections import Counter

    g, w = Counter(got), Counter(want)
    only_spark = list((g - w).elements())[:limit]
    only_sql = list((w - g).elements())[:limit]
    return [f"rows {len(got)} vs {len(want)}", f"only in spark: {only_spark}", f"only in sql: {only_sql}"]
