"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("form_leads", "app_accounts", "app_installs", "visit_requests", "loan_visits", "call_logs",
          "call_outcomes", "bureau_lines", "ad_daily", "campaign_dim", "outcome_ranks", "tracked_numbers", "lead_archive", "bureau_extract")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``base`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(canon(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(canon(v) for v in r) for r in cur.fetchall())


def _sort_key(row) -> tuple:
    return tuple("" if x is None else str(x) for x in row)


def assert_same(df, con, sql: str, show: int = 6) -> None:
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_sql(con, sql)
    assert scols == dcols, f"columns differ: spark {scols} duckdb {dcols}"
    if srows != drows:
        only_s = list((srows - drows).elements())
        only_d = list((drows - srows).elements())
        msg = [f"{len(only_s)} rows only in spark, {len(only_d)} only in duckdb "
               f"(spark {sum(srows.values())}, duckdb {sum(drows.values())})"]
        msg += ["spark : " + repr(r) for r in sorted(only_s, key=_sort_key)[:show]]
        msg += ["duckdb: " + repr(r) for r in sorted(only_d, key=_sort_key)[:show]]
        raise AssertionError("\n".join(msg))
