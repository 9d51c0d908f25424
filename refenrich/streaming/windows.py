"""Trades paired with the changes of their instrument made around the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.operators.temporal import interval_join
from refenrich.plans.common import output_dir
from refenrich.sources.kafka import Topic
from refenrich.sources.schemas import TRADES
from refenrich.sources.tables import Source, stream_table
from refenrich.streaming.runs import (
    checkpoint_location, read_batches, read_state, run_into, run_until_caught_up, use_rocksdb_state, write_batch,
)

# How far behind the newest row one may arrive and still find its partners.
LATENESS = "90 days"


def pairs_within(trades: DataFrame, changes: DataFrame, window_s: int, lateness: str,
                 how: str = "inner") -> DataFrame:
    """Streamed trades (column ``trade``, a struct) with each live change of their
    ISIN made within ``window_s`` seconds either side.

    Rows are kept for partners until the newest row is ``lateness`` and the
    window ahead of them; a row that comes later than that is dropped.
    """
    trade = F.struct(*[F.col(c) for c in trades.columns])
    left = trades.select("isin", "event_ts", trade.alias("trade")).withWatermark("event_ts", lateness)
    right = (changes.where(F.col("isin").isNotNull() & F.col("instrument").isNotNull())
             .select(F.col("isin").alias("c_isin"), "change_id", "changed_at", "instrument")
             .withWatermark("changed_at", lateness))
    return interval_join(left, right, left_key="isin", right_key="c_isin", left_time="event_ts",
                         right_time="changed_at", before_s=window_s, after_s=window_s, how=how)


def pair_columns() -> list:
    return ["trade.txn_id", "trade.isin", "trade.event_ts", "change_id", "changed_at",
            *[F.col(f"instrument.{c}").alias(alias) for c, alias in (
                ("instrument_id", "instrument_id"), ("name", "instrument_name"), ("value", "instrument_value"))]]


def trade_instrument_window_join(spark: SparkSession, source: Source, out_dir: str | None = None,
                                 checkpoint_dir: str | None = None, window_s: int = 300,
                                 lateness: str = LATENESS, max_files_per_trigger: int | None = None,
                                 topic: Topic | None = None) -> DataFrame | None:
    """Pair each trade with every live change of its ISIN made within
    ``window_s`` seconds either side of the trade.  Event-time watermarks bound
    the rows kept for later partners."""
    use_rocksdb_state(spark)
    out = output_dir(spark, "trade_instrument_window_join", out_dir)
    trades = stream_table(spark, source, "trades", max_files_per_trigger).where(F.col("isin").isNotNull())
    pairs = pairs_within(trades.select("txn_id", "isin", "event_ts"),
                         stream_table(spark, source, "instrument_changes", max_files_per_trigger), window_s, lateness)
    return run_into(pairs.select(pair_columns()), topic or f"{out}/output",
                    checkpoint_location(out, checkpoint_dir, "join"))


def window_join_park(spark: SparkSession, source: Source, out_dir: str | None = None,
                     park_dir: str | None = None, checkpoint_dir: str | None = None, window_s: int = 300,
                     lateness: str = LATENESS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pair trades with changes as above, and park each trade once no partner can come.

    Pairs go to ``out_dir``/enriched, parked trades to ``park_dir`` with the
    columns of trades alone.  The result holds the pairs and a row for each
    trade without one, those included that still wait for a partner: were the
    input to end here, they would be parked.
    """
    use_rocksdb_state(spark)
    out = output_dir(spark, "window_join_park", out_dir)
    enriched, parked = f"{out}/enriched", park_dir or f"{out}/parked"
    checkpoint = checkpoint_location(out, checkpoint_dir, "join")
    joined = pairs_within(stream_table(spark, source, "trades", max_files_per_trigger).select(TRADES.names),
                          stream_table(spark, source, "instrument_changes", max_files_per_trigger),
                          window_s, lateness, "left")
    columns = pair_columns()
    found = F.col("change_id").isNotNull()

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            write_batch(df.where(found).select(columns), enriched, batch_id)
            write_batch(df.where(~found).select("trade.*"), parked, batch_id)
        finally:
            df.unpersist()

    run_until_caught_up(joined.writeStream.foreachBatch(write), checkpoint)
    pairs = read_batches(spark, enriched, joined.select(columns).schema)
    waiting = read_state(spark, checkpoint, f"value struct<trade: {TRADES.simpleString()}>", joinSide="left")
    # Trades stay in the state after they found a partner; any other trade of
    # the same ISIN and time found the same ones.
    waiting = waiting.select("value.trade.*").join(
        pairs.select("isin", "event_ts").distinct(), ["isin", "event_ts"], "left_anti")
    alone = read_batches(spark, parked, TRADES).select(TRADES.names).union(waiting.select(TRADES.names))
    return (pairs.withColumn("parked", F.lit(False))
            .unionByName(alone.select("txn_id", "isin", "event_ts", F.lit(True).alias("parked")),
                         allowMissingColumns=True)
            .select("txn_id", "isin", "event_ts", "parked", *pairs.columns[3:]))


# Reference SQL (DuckDB dialect) over all rows of both tables.
WINDOW_PAIRS_SQL = """
SELECT t.txn_id, t.isin, t.event_ts, c.change_id, c.changed_at,
       c.instrument.instrument_id AS instrument_id, c.instrument.name AS instrument_name,
       c.instrument.value AS instrument_value
FROM trades t JOIN instrument_changes c
  ON t.isin = c.isin AND c.instrument IS NOT NULL
 AND c.changed_at BETWEEN t.event_ts - INTERVAL 300 SECONDS AND t.event_ts + INTERVAL 300 SECONDS
"""

PAIRED_OR_PARKED_SQL = """
SELECT t.txn_id, t.isin, t.event_ts, c.change_id IS NULL AS parked, c.change_id, c.changed_at,
       c.instrument.instrument_id AS instrument_id, c.instrument.name AS instrument_name,
       c.instrument.value AS instrument_value
FROM trades t LEFT JOIN instrument_changes c
  ON t.isin = c.isin AND c.instrument IS NOT NULL
 AND c.changed_at BETWEEN t.event_ts - INTERVAL 300 SECONDS AND t.event_ts + INTERVAL 300 SECONDS
"""
