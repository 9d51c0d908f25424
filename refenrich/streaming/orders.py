"""Orders whose fills have stopped, reported while trades stream in."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from refenrich.plans.common import output_dir
from refenrich.sources.tables import Source, stream_table
from refenrich.streaming.keyed import (
    pack_type, packed, process_by_key, shared_key, timer_after, unpacked, unpacked_state,
)
from refenrich.streaming.runs import checkpoint_location, read_state, run_into
from refenrich.streaming.windows import LATENESS

# Times are microseconds, in which rows pass through Python fastest.
FILL = "txnref string, at long, txn_id string"
LAST_FILL = "txnref string, at long, fills long"


class StallWatch(StatefulProcessor):
    """Keeps the fills of the orders that share a key, and a timer for the next that may be the last for long."""

    def __init__(self, gap: dt.timedelta):
        self._gap = gap // dt.timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._fills = handle.getListState("fills", pack_type(FILL))
        self._reported = handle.getValueState("reported", "until long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = []
        for fills in rows:
            self._fills.appendValue(packed(fills, FILL))
            first.append(int(fills["at"].min()))
        self._handle.registerTimer(timer_after(min(first) + self._gap))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        # The watermark has passed: every fill up to this time is here.
        until = timerValues.getCurrentWatermarkInMs()
        since = self._reported.get()[0] if self._reported.exists() else None
        if since is not None and until <= since:
            return
        orders = defaultdict(set)
        for txnref, at, txn_id in unpacked(self._fills.get()):
            if txnref is not None:
                orders[txnref].add((at, txn_id))
        stalls, following = [], []
        for txnref, fills in orders.items():
            times = sorted({at for at, _ in fills})
            for at, later in zip(times, [*times[1:], None]):
                due = timer_after(at + self._gap)
                if later is not None and later - at <= self._gap:
                    continue
                if due > until:
                    following.append(due)
                elif since is None or due > since:
                    stalls.append((txnref, at, len({txn_id for when, txn_id in fills if when <= at})))
        self._reported.update((until,))
        if following:
            self._handle.registerTimer(min(following))
        if stalls:
            yield pd.DataFrame(stalls, columns=["txnref", "at", "fills"])

    def close(self) -> None:
        pass


def stalls_until(fills: DataFrame, end: dt.datetime | None, gap: dt.timedelta) -> DataFrame:
    """The stalls among ``fills`` (txnref, at, txn_id) as they stand at ``end``."""
    in_order = Window.partitionBy("txnref").orderBy("at")
    counted = (fills.groupBy("txnref", "txn_id").agg(F.min("at").alias("first"), F.collect_set("at").alias("times"))
               .select("txnref", "first", F.explode("times").alias("at"))
               .groupBy("txnref", "at").agg(F.count_if(F.col("first") == F.col("at")).alias("new")))
    return (counted.select("txnref", F.col("at").alias("last_fill_at"), (F.col("at") + F.lit(gap)).alias("stalled_at"),
                           F.sum("new").over(in_order).alias("fills"),
                           F.coalesce(F.lead("at").over(in_order), F.lit(end)).alias("next"))
            .where(F.col("next") > F.col("stalled_at")).drop("next"))


def stalled_orders(spark: SparkSession, source: Source, out_dir: str | None = None,
                   checkpoint_dir: str | None = None, gap: dt.timedelta = dt.timedelta(days=7),
                   lateness: str = LATENESS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report each order (txnref) whose next fill does not come within ``gap``.

    The stream writes a stall to ``out_dir`` once no fill can arrive any more
    that would have prevented it, which is ``lateness`` after the newest trade.
    The result adds those that the fills kept so far show: a stall that a late
    trade may still undo, and an order quiet until the newest trade of all.
    """
    out = output_dir(spark, "stalled_orders", out_dir)
    checkpoint = checkpoint_location(out, checkpoint_dir, "stalls")
    # Trades without an order only tell how late it is.
    trades = stream_table(spark, source, "trades", max_files_per_trigger)
    fills = (trades.select("txnref", "txn_id", "event_ts", F.unix_micros("event_ts").alias("at"),
                           shared_key(F.coalesce("txnref", F.col("event_ts").cast("string"))).alias("key"))
             .withWatermark("event_ts", lateness))
    last_fill_at = F.timestamp_micros("at")
    stalls = process_by_key(fills, ["key"], StallWatch(gap), LAST_FILL).select(
        "txnref", last_fill_at.alias("last_fill_at"), (last_fill_at + F.lit(gap)).alias("stalled_at"), "fills")
    written = run_into(stalls, f"{out}/stalls", checkpoint)
    state = read_state(spark, checkpoint, f"key struct<key int>, list_element struct<{pack_type(FILL)}>",
                       stateVarName="fills")
    kept = unpacked_state(state, FILL).select("txnref", last_fill_at.alias("at"), "txn_id")
    newest = kept.agg(F.max("at")).first()[0]
    known = ["txnref", "last_fill_at"]
    open_stalls = stalls_until(kept.where("txnref is not null"), newest, gap).join(written.select(known), known, "left_anti")
    return written.union(open_stalls.select(written.columns))


STALLED_ORDERS_SQL = """
WITH fills AS (SELECT txnref, event_ts, txn_id FROM trades WHERE txnref IS NOT NULL),
steps AS (
    SELECT txnref, event_ts, coalesce(lead(event_ts) OVER (PARTITION BY txnref ORDER BY event_ts),
                                      (SELECT max(event_ts) FROM trades)) AS next
    FROM (SELECT DISTINCT txnref, event_ts FROM fills)
)
SELECT s.txnref, s.event_ts AS last_fill_at, s.event_ts + INTERVAL 7 DAY AS stalled_at,
       (SELECT count(DISTINCT txn_id) FROM fills f WHERE f.txnref = s.txnref AND f.event_ts <= s.event_ts) AS fills
FROM steps s WHERE next > s.event_ts + INTERVAL 7 DAY
"""
