"""Helpers for stream tests: a folder of message files that a file stream replays in order."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

_SCHEMA = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                     ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.string()), ("value", pa.string())])


def write_batches(folder: str, batches: list[list[tuple]], start: int = 0) -> None:
    """One Parquet file per batch of (topic, partition, offset, timestamp, key, value)
    rows, with increasing modification times so the stream reads them in order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=start):
        cols = list(zip(*rows)) if rows else [[] for _ in _SCHEMA]
        table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, _SCHEMA)], schema=_SCHEMA)
        path = os.path.join(folder, f"batch-{i:05d}.parquet")
        pq.write_table(table, path)
        stamp = 1_600_000_000 + i
        os.utime(path, (stamp, stamp))


def invoice_message(offset: int, event: dt.datetime, arrival: dt.datetime, invoice_no: int | None = None,
                    partition: int = 0, kind: str = "ORDER") -> tuple:
    number = offset if invoice_no is None else invoice_no
    body = (f'{{"invoice_no": {number}, "country": "C{number % 2}", "timestamp": "{event:%Y-%m-%d %H:%M:%S}", '
            f'"type": "{kind}", "items": [{{"SKU": "S", "title": "T", "unit_price": 1.25, "quantity": 2}}]}}')
    return ("invoices", partition, offset, arrival.replace(tzinfo=dt.timezone.utc), None, body)
