"""Lookups of records in keyed tables.

A keyed table holds at most one row per key, so every lookup below keeps
the fact side's row count (left joins) or shrinks it (inner, semi, anti).
No join forces a broadcast: Catalyst broadcasts the table side when its size
estimate (an upper bound taken from the files it derives from) is under
``spark.sql.autoBroadcastJoinThreshold`` and plans a shuffle join otherwise;
AQE then re-plans from measured sizes and splits skewed fact partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refenrich.functions.keys import col_of, key_prefix


def _keyed(table: DataFrame, key: str, payload: Column, out: str) -> DataFrame:
    return table.select(F.col(key).alias("_tk"), payload.alias(out), F.lit(True).alias("_hit"))


def lookup_flag(facts: DataFrame, table: DataFrame, fact_key: Column | str, *,
                table_key: str = "isin", payload: Column | None = None,
                out: str = "instrument", found: str = "found") -> DataFrame:
    """Keep every fact; add ``found`` and the matched table payload.

    ``found`` is recomputed for every row from key presence alone, so a
    present key whose attributes are all null is still found.  A null fact
    key never matches.  ``payload`` defaults to the table's ``instrument``
    struct and is null on a miss.
    """
    payload = F.col("instrument") if payload is None else payload
    right = _keyed(table, table_key, payload, out)
    # A join deals rows out by key, all null keys to one task; a hash of the row spreads them.
    keyed = (facts.withColumn("_miss", col_of(fact_key).isNull())
             .withColumn("_fk", F.coalesce(col_of(fact_key), F.xxhash64(*facts.columns).cast("string"))))
    joined = keyed.join(right, (F.col("_fk") == F.col("_tk")) & ~F.col("_miss"), "left")
    return (joined.withColumn(found, F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_tk", "_hit", "_fk", "_miss"))


def lookup_inner(facts: DataFrame, table: DataFrame, fact_key: Column | str, *,
                 table_key: str = "isin", payload: Column | None = None,
                 out: str = "instrument") -> DataFrame:
    """Keep only facts whose key is present; misses are dropped."""
    payload = F.col("instrument") if payload is None else payload
    right = _keyed(table, table_key, payload, out).drop("_hit")
    return facts.join(right, col_of(fact_key) == F.col("_tk"), "inner").drop("_tk")


def lookup_misses(facts: DataFrame, table: DataFrame, fact_key: Column | str, *,
                  table_key: str = "isin") -> DataFrame:
    """Facts with no present key, unchanged (null keys included)."""
    right = table.select(F.col(table_key).alias("_tk"))
    return facts.join(right, col_of(fact_key) == F.col("_tk"), "left_anti")


def lookup_null_on_miss(facts: DataFrame, table: DataFrame, fact_key: Column | str,
                        value: Column, *, table_key: str = "isin",
                        out: str = "enriched") -> DataFrame:
    """Keep every fact; ``out`` is ``value`` on a hit and null on a miss.

    ``value`` may refer to fact columns and to the table's ``instrument``.
    """
    flagged = lookup_flag(facts, table, fact_key, table_key=table_key, out="instrument",
                          found="_found")
    return flagged.withColumn(out, F.when(F.col("_found"), value)).drop("_found")


def lookup_prefix(facts: DataFrame, table: DataFrame, fact_key: Column | str, n: int,
                  *, table_key: str = "key", payload: Column | None = None,
                  out: str = "looked_up") -> DataFrame:
    """Look up the table entry stored under the first ``n`` characters of a key.

    The prefix is an equality key, so this is a hash or sort-merge join
    (a ``startswith`` condition would plan a nested loop).  Keys shorter
    than ``n`` get null.
    """
    payload = F.col("value") if payload is None else payload
    right = _keyed(table, table_key, payload, out).drop("_hit")
    return (facts.withColumn("_pfx", key_prefix(fact_key, n))
            .join(right, F.col("_pfx") == F.col("_tk"), "left").drop("_pfx", "_tk"))
