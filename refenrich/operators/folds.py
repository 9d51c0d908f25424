"""User-defined aggregates over groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


class Fold(NamedTuple):
    """The rules of an aggregate, as column expressions.

    ``start`` is the state of no rows and ``state`` its type as DDL text.
    ``add`` takes a state and a row (a struct), ``merge`` two states, and
    ``finish`` turns the last state into the result.  The order in which rows
    are added and states merged is open and must not matter.
    """

    state: str
    start: Column
    add: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column]


def _rows_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each batch of keys and rows, a list of rows for each key."""
    for batch in batches:
        keys, rows = (column.take(pc.sort_indices(batch.column(0))) for column in batch.columns)
        runs = pc.run_end_encode(keys)
        ends = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends.cast(pa.int32())])
        yield pa.RecordBatch.from_arrays([runs.values, pa.ListArray.from_arrays(ends, rows)], names=["key", "rows"])


def fold_groups(rows: DataFrame, key: str, rules: Fold, out: str = "result") -> DataFrame:
    """One row per ``key`` with the aggregate of its rows in ``out``.

    Rows are folded where they are read, an Arrow batch at a time, and only
    states are shuffled and merged.  So a key that holds a third of all rows
    sends one state for each batch it occurs in.
    """
    def folded(items: str, rule: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(items, rules.start.cast(rules.state),
                           lambda state, item: rule(state, item).cast(rules.state))

    row = F.struct(*[c for c in rows.columns if c != key])
    keyed = rows.select(F.col(key).alias("key"), row.alias("row"))
    kinds = keyed.schema
    grouped = StructType([kinds["key"], StructField("rows", ArrayType(kinds["row"].dataType))])
    partial = keyed.mapInArrow(_rows_by_key, grouped).select("key", folded("rows", rules.add).alias("state"))
    merged = (partial.groupBy("key").agg(F.collect_list("state").alias("states"))
              .select(F.col("key").alias(key), folded("states", rules.merge).alias("state")))
    return merged.select(key, rules.finish(F.col("state")).alias(out))
