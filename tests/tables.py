"""Tiny input table sets built by the tests.

``write_tables`` writes one Parquet file per input table into a folder, with
the real column types (taken from the ``odd`` table set); tables a test does
not name are written empty, and columns a row leaves out are null.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tests.frames import TABLES

D0 = dt.date(2023, 1, 1)


def day(n: int) -> dt.date:
    """Day ``n`` counted from 2023-01-01."""
    return D0 + dt.timedelta(days=n)


def at(n: int, hh: int = 10, mm: int = 0, ss: int = 0) -> dt.datetime:
    """Time of day on day ``n``."""
    return dt.datetime.combine(day(n), dt.time(hh, mm, ss))


def form(record_id: int, phone: str | None, created: dt.datetime, feed: str = "web_form",
         payload: dict | str | None = None, **cols) -> dict:
    """A form_leads row; ``payload`` is JSON-encoded unless it is already text."""
    if payload is None:
        payload = {"source": "website", "utm_source": "google", "utm_campaign": "camp", "cta_id": "2"}
    data = payload if isinstance(payload, str) else json.dumps(payload)
    row = {"record_id": record_id, "feed": feed, "phone": phone, "created_at": created, "loaded_at": created,
           "source": "website", "data": data}
    row.update(cols)
    return row


def write_tables(folder: str, schema_dir: str, **tables: list[dict]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name in TABLES:
        schema = pq.read_schema(os.path.join(schema_dir, f"{name}.parquet"))
        rows = tables.get(name, [])
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder
