"""Live enrichment: trades enriched from instrument state that the changelog
stream keeps changing."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from refenrich.operators.tables import flatten_instrument
from refenrich.plans.common import output_dir
from refenrich.plans.enrichment import ENRICHED_NAMES, table_as_of_trade_time
from refenrich.sources.schemas import INSTRUMENT
from refenrich.sources.tables import Source, stream_table
from refenrich.streaming.keyed import (
    pack_type, packed, packs, process_by_key, shared_key, timer_after, unpacked, unpacked_state,
)
from refenrich.streaming.runs import checkpoint_location, read_state, run_into
from refenrich.streaming.windows import LATENESS

# Times are microseconds, which pass through Python fastest, and ids that may be null are text.
ATTRIBUTES = "instrument_id string, name string, value decimal(18,2), country string"
CHANGE = f"isin string, changed_at long, change_id long, listed boolean, {ATTRIBUTES}"
WAITING = "isin string, txn_id string, event_ts long"
OUTPUT = ("txn_id string, isin string, event_ts long, found boolean, instrument_id string, "
          "instrument_name string, instrument_value decimal(18,2), country string")


class LiveInstruments(StatefulProcessor):
    """Keeps the changes of the instruments that share a key, and their trades until no earlier change can come."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._changes = handle.getListState("changes", pack_type(CHANGE))
        self._waiting = handle.getListState("waiting", pack_type(WAITING))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = []
        for frame in rows:
            trades, changes = frame[frame["is_trade"]], frame[~frame["is_trade"]]
            if len(changes):
                self._changes.appendValue(packed(changes.rename(columns={"micros": "changed_at"}), CHANGE))
            if len(trades):
                self._waiting.appendValue(packed(trades.rename(columns={"micros": "event_ts"}), WAITING))
                first.append(int(trades["micros"].min()))
        if first:
            self._handle.registerTimer(timer_after(min(first)))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        due, later = [], []
        for trade in unpacked(self._waiting.get()):
            (due if timer_after(trade[2]) <= watermark else later).append(trade)
        if not due:
            return
        histories = defaultdict(list)
        for isin, *change in unpacked(self._changes.get()):
            histories[isin].append(change)
        times = {}
        for isin, changes in histories.items():
            changes.sort(key=lambda c: c[:2])
            times[isin] = [at for at, *_ in changes]
        enriched = []
        for isin, txn_id, at in due:
            place = bisect_right(times.get(isin, []), at)
            listed, *instrument = histories[isin][place - 1][2:] if place else [False] + [None] * 4
            enriched.append((txn_id, isin, at, listed, *instrument))
        self._waiting.clear()
        if later:
            self._waiting.put(packs(later))
            self._handle.registerTimer(timer_after(min(at for *_, at in later)))
        # Trades to come need the newest change up to the watermark, and later ones.
        needed = []
        for isin, known in times.items():
            past = sum(timer_after(at) <= watermark for at in known)
            needed += [(isin, *change) for change in histories[isin][max(past - 1, 0):]]
        if len(needed) < sum(map(len, times.values())):
            self._changes.put(packs(needed))
        yield pd.DataFrame(enriched, columns=[column.split()[0] for column in OUTPUT.split(", ")])

    def close(self) -> None:
        pass


def live_instrument_enrichment(spark: SparkSession, source: Source, out_dir: str | None = None,
                               checkpoint_dir: str | None = None, lateness: str = LATENESS, spread: int = 4,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Enrich each trade with its instrument as it stood at the trade's time, from two live streams.

    A trade waits until the newest row is ``lateness`` ahead, when no change
    before it can come any more, and is then written to ``out_dir``.  So the
    order of arrival, the batches and restarts change nothing.  The result adds
    the trades that still wait, enriched from the changes known so far.  Trades
    without an ISIN are not looked up.  Many ISINs share a key of the stream's
    state.  The trades of each are spread over ``spread`` keys, each with its own
    copy of the changes.
    """
    out = output_dir(spark, "live_instrument_enrichment", out_dir)
    checkpoint = checkpoint_location(out, checkpoint_dir, "live")
    trades = stream_table(spark, source, "trades", max_files_per_trigger)
    changes = stream_table(spark, source, "instrument_changes", max_files_per_trigger)
    rows = trades.select("isin", F.pmod(F.hash("txn_id"), F.lit(spread)).alias("copy"), F.lit(True).alias("is_trade"),
                         F.lit(False).alias("listed"), F.lit(0).cast("long").alias("change_id"),
                         F.col("event_ts").alias("at"), "txn_id").unionByName(
        changes.select("isin", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("copy"),
                       F.lit(False).alias("is_trade"), F.col("changed_at").alias("at"), "change_id",
                       F.col("instrument").isNotNull().alias("listed"), "instrument.*"),
        allowMissingColumns=True)
    rows = (rows.where(F.col("isin").isNotNull())
            .withColumns({"key": shared_key(F.col("isin")), "micros": F.unix_micros("at"),
                          "instrument_id": F.col("instrument_id").cast("string")})
            .withWatermark("at", lateness))
    enriched = process_by_key(rows, ["key", "copy"], LiveInstruments(), OUTPUT).withColumns(
        {"event_ts": F.timestamp_micros("event_ts"), "instrument_id": F.col("instrument_id").cast("long")})
    written = run_into(enriched, f"{out}/output", checkpoint)

    def state(name: str, kind: str, time: str) -> DataFrame:
        kept = read_state(spark, checkpoint, f"key struct<key int, copy int>, list_element struct<{pack_type(kind)}>",
                          stateVarName=name)
        return unpacked_state(kept, kind).withColumn(time, F.timestamp_micros(time))

    # Every copy holds the changes that a waiting trade can need.
    instrument = F.when(F.col("listed"), F.struct(INSTRUMENT.names))
    known = (state("changes", CHANGE, "changed_at").where("copy = 0")
             .withColumn("instrument_id", F.col("instrument_id").cast("long")).withColumn("instrument", instrument))
    waiting = table_as_of_trade_time(state("waiting", WAITING, "event_ts"), known)
    return written.union(waiting.select("txn_id", "isin", "event_ts", "found",
                                        *flatten_instrument(waiting, names=ENRICHED_NAMES)))


# Reference SQL (DuckDB dialect): every trade with an ISIN and the newest change
# at or before its time.
LIVE_ENRICHMENT_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS rid FROM trades WHERE isin IS NOT NULL),
m AS (
    SELECT t.rid, c.instrument
    FROM t JOIN instrument_changes c ON c.isin = t.isin AND c.changed_at <= t.event_ts
    QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY c.changed_at DESC, c.change_id DESC) = 1
)
SELECT t.txn_id, t.isin, t.event_ts, coalesce(m.instrument IS NOT NULL, false) AS found,
       m.instrument.instrument_id AS instrument_id, m.instrument.name AS instrument_name,
       m.instrument.value AS instrument_value, m.instrument.country AS country
FROM t LEFT JOIN m USING (rid)
"""
