"""User code over a stream's rows by key, with state and timers of its own."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from refenrich.streaming.runs import use_rocksdb_state


def process_by_key(rows: DataFrame, keys: list[str], processor: StatefulProcessor, output: str) -> DataFrame:
    """Run ``processor`` over the rows of each key of a stream with a watermark.

    It opens its state in ``init``, gets the rows of a key in
    ``handleInputRows`` and its due timers in ``handleExpiredTimer``, and
    returns rows of type ``output``, all as pandas frames.  Timers follow the watermark.  State and
    timers survive restarts, and ``runs.read_state`` shows the state.  All rows
    that a batch has for a key are handled in one task.  Each key has a fixed
    cost in each batch, so small ones should share a key (``shared_key``).
    """
    use_rocksdb_state(rows.sparkSession)
    return rows.groupBy(*keys).transformWithStateInPandas(processor, output, "Append", "EventTime")


def timer_after(micros: int) -> int:
    """The first whole millisecond after a time; once the watermark has reached
    it, no row up to that time can come any more."""
    return micros // 1000 + 1


# How many keys small ones share.  A checkpoint holds state by these keys, so
# the number must not change.
SHARED_KEYS = 512


def shared_key(key: Column) -> Column:
    """One of ``SHARED_KEYS`` numbers, the same for equal keys."""
    return F.pmod(F.xxhash64(key), F.lit(SHARED_KEYS)).cast("int")


def pack_type(fields: str) -> str:
    """The type of state that holds many rows of ``fields`` (DDL text) in an element, column by column."""
    return ", ".join("{} array<{}>".format(*field.split(" ", 1)) for field in fields.split(", "))


def packed(frame: pd.DataFrame, fields: str) -> tuple:
    """The rows of a frame as one element of a list of type ``pack_type``."""
    return tuple(frame[field.split()[0]].tolist() for field in fields.split(", "))


def packs(rows: list[tuple], size: int = 10_000) -> list[tuple]:
    """Rows as elements of a list of type ``pack_type``, each of at most ``size`` rows."""
    return [tuple(map(list, zip(*rows[at:at + size]))) for at in range(0, len(rows), size)]


def unpacked(elements: Iterable[tuple]) -> Iterator[tuple]:
    """The rows in elements that ``packed`` or ``packs`` made."""
    return (row for element in elements for row in zip(*element))


def unpacked_state(kept: DataFrame, fields: str) -> DataFrame:
    """The rows in a list of type ``pack_type``, as ``runs.read_state`` shows it, with the columns of its key."""
    names = [field.split()[0] for field in fields.split(", ")]
    rows = F.explode(F.arrays_zip(*[F.col(f"list_element.{name}").alias(name) for name in names]))
    return kept.select("key", rows.alias("row")).select("key.*", *[F.col("row")[name].alias(name) for name in names])
