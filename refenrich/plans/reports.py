"""Reconciliation and data-quality reports over enrichment results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refenrich.functions.times import is_valid_trade_time
from refenrich.operators.lookup import lookup_flag
from refenrich.plans.common import current_table
from refenrich.sources.tables import read_instrument_changes, read_trades

TOP_UNMATCHED = 20


def _flagged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = read_trades(spark, data_dir)
    return lookup_flag(trades, current_table(spark, data_dir), "isin")


def enrichment_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade date: trades in, found, parked, failed and found amount."""
    flagged = _flagged_trades(spark, data_dir)
    return flagged.groupBy("trade_date").agg(
        F.count("*").alias("trades_in"),
        F.count_if("found").alias("found"),
        F.count_if(~F.col("found")).alias("parked"),
        F.count_if(~is_valid_trade_time("trade_time")).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("found"), F.col("amount"))),
                   F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("found_amount"))


def parked_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why parked trades miss: null key, ISIN deleted, or ISIN never listed."""
    flagged = _flagged_trades(spark, data_dir).where(~F.col("found")).drop("instrument")
    listed = (read_instrument_changes(spark, data_dir).where(F.col("isin").isNotNull())
              .select(F.col("isin").alias("_listed")).distinct())
    marked = flagged.join(listed, F.col("isin") == F.col("_listed"), "left")
    reason = (F.when(F.col("isin").isNull(), F.lit("null_key"))
              .when(F.col("_listed").isNotNull(), F.lit("deleted"))
              .otherwise(F.lit("never_listed")))
    return (marked.withColumn("reason", reason).groupBy("reason")
            .agg(F.count("*").alias("trades"), F.count_distinct("isin").alias("distinct_isins")))


def _parked_with_isin(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flagged_trades(spark, data_dir).where(~F.col("found") & F.col("isin").isNotNull())


def top_unmatched_isins(spark: SparkSession, data_dir: str, top: int = TOP_UNMATCHED) -> DataFrame:
    """The ISIN values with the most parked trades (a top-k report)."""
    per_isin = (_parked_with_isin(spark, data_dir).groupBy("isin")
                .agg(F.count("*").alias("trades"),
                     F.sum("amount").cast("decimal(28,2)").alias("amount")))
    # Distributed top-k: each task keeps its best rows before the final merge.
    best = per_isin.orderBy(F.col("trades").desc(), F.col("isin").asc()).limit(top)
    w = Window.orderBy(F.col("trades").desc(), F.col("isin").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "isin", "trades",
                       "amount")


def approx_parked_isins_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per trade date: exact parked trades and estimated distinct parked ISINs."""
    return (_parked_with_isin(spark, data_dir).groupBy("trade_date")
            .agg(F.count("*").alias("parked"),
                 F.approx_count_distinct("isin", rsd).alias("approx_isins")))


# Expected-result SQL (DuckDB dialect) for the exact reports above.

_FLAGGED = """
WITH cit AS (
    SELECT isin FROM instrument_changes WHERE isin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY change_id DESC) = 1
        AND instrument IS NOT NULL
),
f AS (SELECT t.*, c.isin IS NOT NULL AS found FROM trades t LEFT JOIN cit c ON t.isin = c.isin)
"""

DAILY_RECONCILIATION_SQL = _FLAGGED + r"""
SELECT trade_date, count(*) AS trades_in, count(*) FILTER (WHERE found) AS found,
       count(*) FILTER (WHERE NOT found) AS parked,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trade_time,
           '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{3}')
           AND try_strptime(trade_time, '%d-%b-%Y %H.%M.%S.%g') IS NOT NULL, false)) AS failed,
       CAST(coalesce(sum(amount) FILTER (WHERE found), 0) AS DECIMAL(28,2)) AS found_amount
FROM f GROUP BY trade_date
"""

PARKED_REASONS_SQL = _FLAGGED + """
, listed AS (SELECT DISTINCT isin FROM instrument_changes WHERE isin IS NOT NULL)
SELECT reason, count(*) AS trades, count(DISTINCT isin) AS distinct_isins FROM (
    SELECT f.isin, CASE WHEN f.isin IS NULL THEN 'null_key'
                        WHEN l.isin IS NOT NULL THEN 'deleted' ELSE 'never_listed' END AS reason
    FROM f LEFT JOIN listed l ON f.isin = l.isin WHERE NOT f.found)
GROUP BY reason
"""

TOP_UNMATCHED_SQL = _FLAGGED + """
SELECT CAST(row_number() OVER (ORDER BY trades DESC, isin) AS INTEGER) AS rank, isin, trades, amount
FROM (SELECT isin, count(*) AS trades, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
      FROM f WHERE NOT found AND isin IS NOT NULL GROUP BY isin)
ORDER BY trades DESC, isin LIMIT 20
"""


def enrichment_coverage_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-character ISIN prefix (issuer): trades, found, parked and the
    found share, to show where reference data is missing.  Trades with a null
    or shorter ISIN form the null-prefix group."""
    from refenrich.functions.keys import key_prefix
    flagged = _flagged_trades(spark, data_dir).withColumn("prefix", key_prefix("isin"))
    per_prefix = flagged.groupBy("prefix").agg(
        F.count("*").alias("trades"), F.count_if("found").alias("found"),
        F.count_if(~F.col("found")).alias("parked"))
    return per_prefix.withColumn("found_share",
                                 (F.col("found") / F.col("trades")).cast("double"))


# Lateness bands of trade arrival, in seconds after the trade happened.
ON_TIME_S, MINUTES_S, HOURS_S = 60, 3600, 86400


def trade_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade date: how late trades arrive (received_at minus event_ts),
    in bands up to a minute, an hour, a day and beyond, with the maximum; the
    figures that size a stream's watermark delay."""
    trades = read_trades(spark, data_dir)
    late = (F.unix_micros("received_at") - F.unix_micros("event_ts")) / 1e6
    t = trades.withColumn("late_s", late)
    return t.groupBy("trade_date").agg(
        F.count("*").alias("trades"),
        F.count_if(F.col("late_s") <= ON_TIME_S).alias("within_minute"),
        F.count_if((F.col("late_s") > ON_TIME_S) & (F.col("late_s") <= MINUTES_S))
        .alias("within_hour"),
        F.count_if((F.col("late_s") > MINUTES_S) & (F.col("late_s") <= HOURS_S))
        .alias("within_day"),
        F.count_if(F.col("late_s") > HOURS_S).alias("over_day"),
        F.max("late_s").cast("double").alias("max_late_s"))


PREFIX_COVERAGE_SQL = _FLAGGED + """
SELECT prefix, count(*) AS trades, count(*) FILTER (WHERE found) AS found,
       count(*) FILTER (WHERE NOT found) AS parked,
       (count(*) FILTER (WHERE found)) / count(*) AS found_share
FROM (SELECT *, CASE WHEN length(isin) >= 5 THEN substr(isin, 1, 5) END AS prefix FROM f)
GROUP BY prefix
"""

LATENESS_PROFILE_SQL = """
SELECT trade_date, count(*) AS trades,
       count(*) FILTER (WHERE late_s <= 60) AS within_minute,
       count(*) FILTER (WHERE late_s > 60 AND late_s <= 3600) AS within_hour,
       count(*) FILTER (WHERE late_s > 3600 AND late_s <= 86400) AS within_day,
       count(*) FILTER (WHERE late_s > 86400) AS over_day,
       max(late_s) AS max_late_s
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS late_s FROM trades)
GROUP BY trade_date
"""


def trades_before_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade date: trades found in the current instrument table that had
    no live version at their own time (found now, parked then), and how many
    of them came before the ISIN's first live listing; a measure of how late
    reference data arrives."""
    from refenrich.plans.enrichment import table_as_of_trade_time
    changes = read_instrument_changes(spark, data_dir)
    trades = read_trades(spark, data_dir).where(F.col("isin").isNotNull())
    now = lookup_flag(trades, current_table(spark, data_dir), "isin", found="found_now")
    then = table_as_of_trade_time(now.drop("instrument"), changes)
    first = (changes.where(F.col("isin").isNotNull() & F.col("instrument").isNotNull())
             .groupBy(F.col("isin").alias("_fi")).agg(F.min("changed_at").alias("_first")))
    late = (then.where(F.col("found_now") & ~F.col("found"))
            .join(first, F.col("isin") == F.col("_fi"), "left"))
    return late.groupBy("trade_date").agg(
        F.count("*").alias("found_now_parked_then"),
        F.count_if(F.col("_first") > F.col("event_ts")).alias("before_first_listing"))


TRADES_BEFORE_LISTING_SQL = _FLAGGED + """
, t AS (SELECT *, row_number() OVER () AS rid FROM f WHERE isin IS NOT NULL AND found),
m AS (
    SELECT t.rid, c.instrument
    FROM t JOIN instrument_changes c ON c.isin = t.isin AND c.changed_at <= t.event_ts
    QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY c.changed_at DESC, c.change_id DESC) = 1
),
first AS (SELECT isin, min(changed_at) AS first_at FROM instrument_changes
          WHERE isin IS NOT NULL AND instrument IS NOT NULL GROUP BY isin)
SELECT t.trade_date, count(*) AS found_now_parked_then,
       count(*) FILTER (WHERE fl.first_at > t.event_ts) AS before_first_listing
FROM t LEFT JOIN m USING (rid) LEFT JOIN first fl ON t.isin = fl.isin
WHERE m.instrument IS NULL
GROUP BY t.trade_date
"""


# Age after which a live instrument version counts as stale.
STALE_AFTER_DAYS = 7


def stale_reference_data(spark: SparkSession, data_dir: str,
                         max_age_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Per trade date and ISIN: trades of ISINs whose current live version was
    produced more than ``max_age_days`` before the end of that (UTC) day, with
    the version's age, to prioritise reference-data refreshes.

    Trades are counted per (date, ISIN) first (partial aggregation), so only
    those counts meet the current table.
    """
    from refenrich.functions.times import utc_day_end
    per_day = (read_trades(spark, data_dir).where(F.col("isin").isNotNull())
               .groupBy("trade_date", "isin").agg(F.count("*").alias("trades")))
    table = current_table(spark, data_dir, ("changed_at",)).withColumnRenamed("isin", "_ti")
    joined = per_day.join(table, F.col("isin") == F.col("_ti"), "inner")
    age_s = (F.unix_micros(utc_day_end("trade_date")) - F.unix_micros("changed_at")) / 1e6
    aged = joined.withColumn("age_days", (age_s / 86400).cast("double"))
    return aged.where(F.col("age_days") > max_age_days).select(
        "trade_date", "isin", "trades", F.col("changed_at").alias("version_changed_at"),
        "age_days")


STALE_REFERENCE_SQL = """
WITH cit AS (
    SELECT isin, changed_at FROM instrument_changes WHERE isin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY change_id DESC) = 1
        AND instrument IS NOT NULL
),
d AS (SELECT trade_date, isin, count(*) AS trades FROM trades WHERE isin IS NOT NULL
      GROUP BY trade_date, isin),
a AS (
    SELECT d.trade_date, d.isin, d.trades, c.changed_at AS version_changed_at,
           (epoch_us(CAST(TRY_CAST(d.trade_date AS DATE) AS TIMESTAMPTZ) + INTERVAL 1 DAY)
            - epoch_us(c.changed_at)) / 1e6 / 86400 AS age_days
    FROM d JOIN cit c ON d.isin = c.isin
)
SELECT * FROM a WHERE age_days > 7
"""
