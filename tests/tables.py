"""Write small hand-made tables as single Parquet files, named like the real ones.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from refenrich.sources.schemas import TABLES

BASE = dt.datetime(2026, 3, 2)


def write_table(spark, folder: str, name: str, rows: list[tuple], suffix: str = "") -> None:
    df = spark.createDataFrame(rows, TABLES[name])
    pq.write_table(df.toArrow(), f"{folder}/{name}{suffix}.parquet")


def at(minutes: float) -> dt.datetime:
    return BASE + dt.timedelta(minutes=minutes)


def change(cid, isin, inst, minutes=None, epoch=None):
    """An instrument_changes row; inst is (id, name, value, country) or None."""
    return (cid, isin, epoch if epoch is not None else str(1772409600000 + cid), inst,
            at(cid if minutes is None else minutes))


def trade(txn, isin, minutes=0.0, txnref=None, amount=None, trade_time=None, trade_date=None):
    ts = at(minutes)
    return (txn, txnref, isin, trade_date or ts.strftime("%Y-%m-%d"), trade_time, amount, 1,
            "BOOK", None, None, ts, ts)


def probe(pid, kind, key, range_end=None, max_rows=None, as_of=None):
    return (pid, kind, key, range_end, max_rows, as_of, BASE)
