"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDED_TABLES = [
    "order_log", "order_wire", "feedback_log", "vote_log", "promotion_wire", "payment_log", "inventory_log",
    "color_vote_log", "layout_vote_log", "member_log", "purchase_log", "offer_rule",
]


def norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value["key"], list):
            return tuple(sorted(zip(value["key"], value["value"])))
        return tuple(sorted(value.items()))
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).hex()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in LANDED_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], rows(cur.fetchall())


def write_landed(spark, records, schema, folder: str, name: str) -> str:
    """Write made-up records as one landed table file; return its path."""
    import pyarrow.parquet as pq

    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(spark.createDataFrame(records, schema).toArrow(), path)
    return path
