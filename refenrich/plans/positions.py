"""Trades that need attention, positions of trading books, and gains on reversed trades."""

from __future__ import annotations

from collections import deque
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.operators.lookup import lookup_flag
from refenrich.operators.routing import Output, write_first_matches
from refenrich.plans.common import current_table, output_dir
from refenrich.plans.enrichment import CURRENT_INSTRUMENTS_CTE, TRADE_COLUMNS
from refenrich.plans.upkeep import LATEST_AMENDMENTS, latest_amendments
from refenrich.sources.schemas import TRADES
from refenrich.sources.tables import read_trades


def exception_queues() -> list[Output]:
    """Which trades need attention, the most pressing reason first."""
    listed = F.col("instrument.value")
    return [Output("unlisted", ~F.col("listed"), TRADE_COLUMNS),
            Output("reversal", F.col("amount") < 0, TRADE_COLUMNS),
            Output("off_price", F.abs(F.col("value") - listed) * 10 > F.abs(listed), TRADE_COLUMNS)]


def route_trade_exceptions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           queues: list[Output] | None = None) -> DataFrame:
    """Write each trade that needs attention to the first queue whose condition
    it meets, and drop the others.

    ``queues`` can name other conditions, on the trade's columns, ``listed``
    (its ISIN has a current instrument) and ``instrument``.
    """
    out = output_dir(spark, "route_trade_exceptions", out_dir)
    queues = queues or exception_queues()
    trades = lookup_flag(read_trades(spark, data_dir), current_table(spark, data_dir), "isin", found="listed")
    write_first_matches(trades, out, queues)
    return reduce(DataFrame.union, [
        spark.read.schema(TRADES).parquet(f"{out}/{q.name}")
        .select(F.lit(q.name).alias("queue"), "txn_id", "isin", "amount", "value") for q in queues])


def value_book_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trading book's position per ISIN at the instrument's current value,
    with the profit against what it cost.  Reversed trades count as negative."""
    trades = latest_amendments(read_trades(spark, data_dir)).dropna(subset=["isin", "amount", "number"])
    signed = F.when(F.col("amount") < 0, -F.col("number")).otherwise(F.col("number"))
    held = trades.groupBy("name", "isin").agg(
        F.sum(signed.cast("decimal(20,0)")).cast("decimal(38,0)").alias("quantity"), F.sum("amount").alias("cost"))
    valued = lookup_flag(held, current_table(spark, data_dir), "isin").withColumn(
        "market_value", (F.col("quantity") * F.col("instrument.value")).cast("decimal(38,2)"))
    return valued.select("name", "isin", "quantity", F.col("cost").cast("decimal(28,2)").alias("cost"), "market_value",
                         (F.col("market_value") - F.col("cost")).cast("decimal(38,2)").alias("profit"))


MATCH = "reversal_id string, txn_id string, isin string, name string, quantity long, gain decimal(38,2)"


class MatchReversals:
    """Table function over trades in order of ISIN, book and time.

    Holds the trades of the current ISIN and book that have quantity left; a
    reversal takes its quantity from the oldest of them.
    """

    def __init__(self):
        self._book, self._open = None, deque()

    def eval(self, trades: pa.RecordBatch):
        found = []
        columns = ("txn_id", "isin", "name", "reversal", "number", "value")
        for txn_id, isin, name, reversal, left, value in zip(*(trades[c].to_pylist() for c in columns)):
            if (isin, name) != self._book:
                self._book, self._open = (isin, name), deque()
            if not reversal:
                self._open.append([txn_id, left, value])
                continue
            while left and self._open:
                source, available, cost = oldest = self._open[0]
                taken = min(left, available)
                gain = None if value is None or cost is None else taken * (value - cost)
                found.append((txn_id, source, isin, name, taken, gain))
                left, oldest[1] = left - taken, available - taken
                if not oldest[1]:
                    self._open.popleft()
            if left:
                found.append((txn_id, None, isin, name, left, None))
        types = [pa.string()] * 4 + [pa.int64(), pa.decimal128(38, 2)]
        names = [column.split()[0] for column in MATCH.split(", ")]
        yield pa.table({n: pa.array(c, t) for n, c, t in zip(names, zip(*found) if found else [()] * 6, types)})


def match_reversals_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversed quantities to earlier trades of the same ISIN and book,
    first in, first out, with the gain realised on each match.

    The trades of an ISIN and book pass through one task in order, which holds
    only the trades that are not yet used up.  Many of them share a call of the
    table function, as most are small and each call has a fixed cost.
    """
    calls = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    trades = (latest_amendments(read_trades(spark, data_dir))
              .where("isin is not null and number > 0 and amount <> 0")
              .select("txn_id", "isin", "name", (F.col("amount") < 0).alias("reversal"), "number", "value", "event_ts",
                      F.pmod(F.xxhash64("isin", "name"), F.lit(calls)).alias("call")))
    match = F.arrow_udtf(MatchReversals, returnType=MATCH)
    return match(trades.asTable().partitionBy("call").orderBy("isin", "name", "event_ts", "txn_id"))


# Reference SQL (DuckDB dialect, tables as views under their names).

TRADE_EXCEPTIONS_SQL = f"""
WITH {CURRENT_INSTRUMENTS_CTE}
SELECT CASE WHEN c.isin IS NULL THEN 'unlisted' WHEN t.amount < 0 THEN 'reversal' ELSE 'off_price' END AS queue,
       t.txn_id, t.isin, t.amount, t.value
FROM trades t LEFT JOIN cit c ON t.isin = c.isin
WHERE c.isin IS NULL OR t.amount < 0 OR abs(t.value - c.instrument.value) * 10 > abs(c.instrument.value)
"""

BOOK_POSITIONS_SQL = f"""
WITH {CURRENT_INSTRUMENTS_CTE},
held AS (
    SELECT name, isin, CAST(sum(CASE WHEN amount < 0 THEN -number ELSE number END) AS DECIMAL(38,0)) AS quantity,
           CAST(sum(amount) AS DECIMAL(28,2)) AS cost
    FROM ({LATEST_AMENDMENTS}) WHERE isin IS NOT NULL AND amount IS NOT NULL AND number IS NOT NULL
    GROUP BY name, isin
)
SELECT h.name, h.isin, quantity, cost, CAST(quantity AS DECIMAL(20,0)) * c.instrument.value AS market_value,
       CAST(quantity AS DECIMAL(20,0)) * c.instrument.value - cost AS profit
FROM held h LEFT JOIN cit c ON h.isin = c.isin
"""
