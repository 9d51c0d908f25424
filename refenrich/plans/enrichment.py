"""Enrichment of trades with instrument attributes.

Snapshot jobs look trades up in the current instrument table; temporal jobs
look them up in the table as it stood at each trade's time.  Jobs with
several outputs compute a route column once and write every output in one
pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from refenrich.functions.times import utc_day_end, whole_number
from refenrich.operators.lookup import lookup_flag, lookup_inner, lookup_null_on_miss
from refenrich.operators.routing import Output, read_routes, write_first_matches, write_routes
from refenrich.operators.scans import group_scan
from refenrich.operators.skew import hot_keys, salted_repartition, salted_table
from refenrich.operators.tables import current_instruments, flatten_instrument
from refenrich.operators.temporal import DAY_MICROS, DAY_MS, asof_join
from refenrich.plans.common import (
    check_accounted, count_by, current_table, output_dir,
)
from refenrich.sources import avro
from refenrich.sources.schemas import (
    ENRICHED_INSTRUMENT_LAYOUT, ENRICHED_TRANSACTION, MONEY, TRADES,
)
from refenrich.sources.tables import read_instrument_changes, read_trades

TRADE_COLUMNS = [f.name for f in TRADES.fields]
ENRICHED_NAMES = {"name": "instrument_name", "value": "instrument_value"}

def enrich_trades(trades: DataFrame, table: DataFrame) -> DataFrame:
    """Every trade with ``found`` and the instrument's attributes (null on a miss)."""
    flagged = lookup_flag(trades, table, "isin")
    return flagged.select(*TRADE_COLUMNS, "found",
                          *flatten_instrument(flagged, names=ENRICHED_NAMES))


def enrich_trades_found_parked(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Enrich every trade by ISIN; found trades to the enriched output, the
    rest, unchanged, to the parking output.

    The outputs are the tables ``found`` and ``parked`` in ``out_dir``.
    Afterwards their row counts must add up to the input's, or the job fails.
    """
    out = output_dir(spark, "enrich_trades_found_parked", out_dir)
    trades = read_trades(spark, data_dir)
    enriched = enrich_trades(trades, current_table(spark, data_dir))
    write_first_matches(enriched, out, [Output("found", F.col("found")),
                                        Output("parked", ~F.col("found"), TRADE_COLUMNS)])
    found, parked = spark.read.schema(enriched.schema).parquet(f"{out}/found"), read_parked_trades(spark, out)
    check_accounted(trades.count(), {"found": found.count(), "parked": parked.count()}, "enrich_trades_found_parked")
    return found.unionByName(parked.withColumn("found", F.lit(False)), allowMissingColumns=True)


def read_parked_trades(spark: SparkSession, out: str) -> DataFrame:
    """The trades that a job has parked in its output folder ``out``."""
    return spark.read.schema(TRADES).parquet(f"{out}/parked")


def rekey_isin_inner_enrich(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Re-key trades by ISIN, co-locate them by the new key, and inner-join
    the current instrument table; misses are dropped.

    Trades are repartitioned by (key, salt): every key stays in one partition
    except hot keys (estimated from a sample), whose rows are spread over
    several sub-keys; the table rows of just those keys are copied per
    sub-key, so the join needs no further shuffle of trades.
    """
    out = output_dir(spark, "rekey_isin_inner_enrich", out_dir)
    trades = (read_trades(spark, data_dir).where(F.col("isin").isNotNull())
              .withColumn("key", F.col("isin")))
    hot = hot_keys(trades, "key")
    trades = salted_repartition(trades, "key", hot)
    table = salted_table(current_table(spark, data_dir).withColumnRenamed("isin", "_tk"),
                         "_tk", hot).withColumnRenamed("_salt", "_tsalt")
    joined = trades.join(table, (F.col("key") == F.col("_tk"))
                         & (F.col("_salt") == F.col("_tsalt")), "inner")
    result = joined.select("key", F.col("txn_id").alias("id"), "name", "value",
                           F.col("instrument.instrument_id").alias("instrument_id"),
                           F.col("instrument.name").alias("instrument_name"),
                           F.col("instrument.value").alias("instrument_value"))
    result.write.mode("overwrite").parquet(out)
    return spark.read.schema(result.schema).parquet(out)


def _instrument_layout(prefix_id: str = "id") -> F.Column:
    return F.struct(F.col("txn_id").alias(prefix_id), F.col("amount"),
                    F.col("instrument.instrument_id").alias("instrumentId"),
                    F.col("instrument.name").alias("instrumentName"),
                    F.col("instrument.value").alias("instrumentValue"),
                    F.col("instrument.country").alias("instrumentCountry"))


def lookup_null_on_miss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key every trade by ISIN with its enriched value, or a null value on a miss."""
    trades = read_trades(spark, data_dir)
    looked = lookup_null_on_miss(trades, current_table(spark, data_dir), "isin",
                                 _instrument_layout())
    return looked.select(F.col("isin").alias("key"),
                         F.col("enriched").cast(ENRICHED_INSTRUMENT_LAYOUT).alias("enriched"))


def found_enriched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched transaction records (id, amount, number, name, value, country)
    of the trades found in the current instrument table, with their ISIN."""
    trades = read_trades(spark, data_dir)
    hits = lookup_inner(trades, current_table(spark, data_dir), "isin")
    return hits.select("isin", F.col("txn_id").alias("id"), "amount", "number",
                       F.col("instrument.name").alias("name"),
                       F.col("instrument.value").alias("value"),
                       F.col("instrument.country").alias("country"))


def avro_roundtrip_enriched(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write found enriched trades as typed Avro records and read them back."""
    out = output_dir(spark, "avro_roundtrip_enriched", out_dir)
    records = found_enriched_records(spark, data_dir).drop("isin")
    avro.write_records(records, out, ENRICHED_TRANSACTION, "EnrichedTransaction")
    return avro.read_records(spark, out, ENRICHED_TRANSACTION)


def json_export_enriched(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Publish found enriched trades as topic records: ISIN key, JSON value."""
    out = output_dir(spark, "json_export_enriched", out_dir)
    records = found_enriched_records(spark, data_dir)
    topic = records.select(
        F.encode(F.col("isin"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*[f.name for f in ENRICHED_TRANSACTION.fields]),
                           {"ignoreNullFields": "false"}), "UTF-8").alias("value"))
    topic.write.mode("overwrite").parquet(out)
    return spark.read.schema(topic.schema).parquet(out)


def end_of_day_store(changes: DataFrame, dates: DataFrame) -> DataFrame:
    """Instrument state at the end of each requested (isin, date).

    ``dates`` holds distinct (isin, trade_date) pairs.  The state is the
    change with the greatest change_id among changes made before the end of
    that UTC day; the entry exists when that change is not a tombstone.
    Implemented as an as-of join of (isin, day end) on the changelog ordered
    by (changed_at, change_id) after a running maximum of change_id, so each
    pair picks one version without scanning all of them.
    """
    # State after a change = the change with the greatest change_id seen so
    # far in time order: a running maximum from a grouped scan.
    ordered = changes.where(F.col("isin").isNotNull()).select(
        "isin", "change_id", F.unix_micros("changed_at").alias("t"))
    scanned = group_scan(ordered, "isin", F.floor(F.col("t") / DAY_MICROS), [F.col("t"), F.col("change_id")],
                         max_before="change_id")
    states = scanned.withColumn(
        "state_id", F.greatest("change_id", "change_id_max_before"))
    requests = dates.withColumn("_end", F.unix_micros(utc_day_end("trade_date")) - 1)
    joined = asof_join(requests, states, fact_key=F.col("isin"), fact_time=F.col("_end"),
                       version_key=F.col("isin"), version_start=F.col("t"),
                       version_order=F.col("change_id"), payload=F.col("state_id"),
                       bucket_width=DAY_MICROS, out="state_id")
    # change_id is unique: one equi-join fetches the state's instrument.
    instruments = changes.select(F.col("change_id").alias("state_id"), "instrument")
    return (joined.join(instruments, "state_id", "left")
            .select("isin", "trade_date", "instrument"))


def enrich_by_isin_trade_date(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Key trades by ISIN and trade date and enrich them from the end-of-day
    instrument store under the same key; null value on a miss."""
    out = output_dir(spark, "enrich_by_isin_trade_date", out_dir)
    trades = read_trades(spark, data_dir).withColumn(
        "key", F.concat(F.col("isin"), F.col("trade_date")))
    # Co-locate by the composite key; hot keys are split over sub-keys.
    hot = hot_keys(trades, "key")
    trades = salted_repartition(trades, "key", hot)
    dates = (trades.where(F.col("key").isNotNull()).select("isin", "trade_date").distinct())
    store = (end_of_day_store(read_instrument_changes(spark, data_dir), dates)
             .where(F.col("instrument").isNotNull())
             .select(F.concat("isin", "trade_date").alias("_sk"), "instrument"))
    store = salted_table(store, "_sk", hot).withColumnRenamed("_salt", "_ssalt")
    joined = trades.join(store, (F.col("key") == F.col("_sk"))
                         & (F.col("_salt") == F.col("_ssalt")), "left")
    result = joined.select("key", F.when(F.col("_sk").isNotNull(), _instrument_layout())
                           .cast(ENRICHED_INSTRUMENT_LAYOUT).alias("enriched"))
    result.write.mode("overwrite").parquet(out)
    return spark.read.schema(result.schema).parquet(out)


def reprocess_parked_trades(spark: SparkSession, data_dir: str,
                            cutoff: str = "2026-03-16T00:00:00Z",
                            out_dir: str | None = None) -> DataFrame:
    """Retry trades parked against the snapshot before ``cutoff`` with the
    current table, releasing those that now match.

    The parked table is written first (as the earlier run left it).  The retry
    reads it and writes its outcome, from which the parked table is then
    replaced by the trades still unmatched, so no path is overwritten while read.
    """
    from refenrich.functions.times import utc_timestamp
    out = output_dir(spark, "reprocess_parked_trades", out_dir)
    changes = read_instrument_changes(spark, data_dir)
    trades = read_trades(spark, data_dir)
    earlier = current_instruments(changes.where(F.col("changed_at") < utc_timestamp(cutoff)),
                                  ("instrument",))
    parked = lookup_flag(trades, earlier, "isin").where(~F.col("found")).select(*TRADE_COLUMNS)
    parked.write.mode("overwrite").parquet(f"{out}/parked")
    parked = spark.read.schema(TRADES).parquet(f"{out}/parked")

    retried = lookup_flag(parked, current_instruments(changes, ("instrument",)), "isin")
    routed = retried.select(
        *TRADE_COLUMNS, F.col("found").alias("released"),
        F.col("instrument.name").alias("instrument_name"),
        F.col("instrument.value").alias("instrument_value"),
        F.when(F.col("found"), F.lit("enriched")).otherwise(F.lit("parked")).alias("route"))
    write_routes(routed, f"{out}/retry")
    back = read_routes(spark, f"{out}/retry", routed.schema)
    check_accounted(parked.count(), count_by(back, "route"), "reprocess_parked_trades")
    (back.where(F.col("route") == "parked").select(*TRADE_COLUMNS)
     .write.mode("overwrite").parquet(f"{out}/parked"))
    return back.select("txn_id", "isin", "released", "instrument_name", "instrument_value")


def asof_enrich_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every trade with the instrument version whose business epoch is
    the latest at or before the trade's time (ties: the later change)."""
    trades = read_trades(spark, data_dir)
    versions = (read_instrument_changes(spark, data_dir)
                .withColumn("epoch_ms", whole_number("epoch"))
                .where(F.col("isin").isNotNull() & F.col("epoch_ms").isNotNull()))
    joined = asof_join(trades, versions, fact_key=F.col("isin"),
                       fact_time=F.unix_millis("event_ts"), version_key=F.col("isin"),
                       version_start=F.col("epoch_ms"), version_order=F.col("change_id"),
                       payload=F.struct("epoch_ms", "change_id", "instrument"),
                       bucket_width=DAY_MS)
    found = F.col("version.instrument").isNotNull()
    return joined.select(
        "txn_id", "isin", "event_ts", F.coalesce(found, F.lit(False)).alias("found"),
        F.col("version.epoch_ms").alias("epoch_ms"),
        F.col("version.change_id").alias("change_id"),
        *flatten_instrument(joined, "version.instrument", ENRICHED_NAMES))


def table_as_of_trade_time(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Every trade with ``found`` and the instrument as the table stood at its
    event time: the change with the greatest (changed_at, change_id) at or
    before event_ts.  A later change never affects an earlier trade."""
    versions = changes.where(F.col("isin").isNotNull())
    joined = asof_join(trades, versions, fact_key=F.col("isin"),
                       fact_time=F.unix_micros("event_ts"), version_key=F.col("isin"),
                       version_start=F.unix_micros("changed_at"),
                       version_order=F.col("change_id"),
                       payload=F.col("instrument"), bucket_width=DAY_MICROS,
                       out="instrument")
    return joined.withColumn("found", F.col("instrument").isNotNull())


def stream_table_join_park(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Join each trade to the instrument table as it stood at the trade's time;
    write every result to the output and the unmatched trades, unchanged, to
    the park output."""
    out = output_dir(spark, "stream_table_join_park", out_dir)
    trades = read_trades(spark, data_dir)
    joined = table_as_of_trade_time(trades, read_instrument_changes(spark, data_dir))
    results = joined.select(*TRADE_COLUMNS, "found", *flatten_instrument(joined, names=ENRICHED_NAMES))
    results.write.mode("overwrite").parquet(f"{out}/enriched")
    back = spark.read.schema(results.schema).parquet(f"{out}/enriched")
    back.where(~F.col("found")).select(*TRADE_COLUMNS).write.mode("overwrite").parquet(f"{out}/parked")
    check_accounted(trades.count(), {"results": back.count()}, "stream_table_join_park")
    return back.select("txn_id", "isin", "event_ts", "amount", "number", "found",
                       "instrument_id", "instrument_name", "instrument_value", "country")


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; the tests compare each job with it.

CURRENT_INSTRUMENTS_CTE = """
current_instruments AS (
    SELECT isin, change_id, epoch, instrument, changed_at
    FROM instrument_changes
    WHERE isin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY change_id DESC) = 1
),
cit AS (SELECT * FROM current_instruments WHERE instrument IS NOT NULL)"""

TRADES_FOUND_OR_PARKED_SQL = f"""
WITH {CURRENT_INSTRUMENTS_CTE}
SELECT t.*, c.isin IS NOT NULL AS found,
       c.instrument.instrument_id AS instrument_id, c.instrument.name AS instrument_name,
       c.instrument.value AS instrument_value, c.instrument.country AS country
FROM trades t LEFT JOIN cit c ON t.isin = c.isin
"""

REKEYED_INNER_ENRICHED_SQL = f"""
WITH {CURRENT_INSTRUMENTS_CTE}
SELECT t.isin AS key, t.txn_id AS id, t.name, t.value,
       c.instrument.instrument_id AS instrument_id, c.instrument.name AS instrument_name,
       c.instrument.value AS instrument_value
FROM trades t JOIN cit c ON t.isin = c.isin
"""

NULL_ON_MISS_LAYOUT_SQL = f"""
WITH {CURRENT_INSTRUMENTS_CTE}
SELECT t.isin AS key,
       CASE WHEN c.isin IS NOT NULL THEN struct_pack(
           id := t.txn_id, amount := t.amount,
           instrumentId := c.instrument.instrument_id, instrumentName := c.instrument.name,
           instrumentValue := c.instrument.value, instrumentCountry := c.instrument.country)
       END AS enriched
FROM trades t LEFT JOIN cit c ON t.isin = c.isin
"""

FOUND_ENRICHED_RECORDS_SQL = f"""
WITH {CURRENT_INSTRUMENTS_CTE}
SELECT t.txn_id AS id, t.amount, t.number, c.instrument.name AS name,
       c.instrument.value AS value, c.instrument.country AS country
FROM trades t JOIN cit c ON t.isin = c.isin
"""

END_OF_DAY_ENRICHED_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS rid FROM trades),
state AS (
    SELECT t.rid, c.instrument
    FROM t JOIN instrument_changes c
      ON c.isin = t.isin
     AND c.changed_at < CAST(TRY_CAST(t.trade_date AS DATE) AS TIMESTAMPTZ) + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY c.change_id DESC) = 1
)
SELECT t.isin || t.trade_date AS key,
       CASE WHEN s.instrument IS NOT NULL THEN struct_pack(
           id := t.txn_id, amount := t.amount,
           instrumentId := s.instrument.instrument_id, instrumentName := s.instrument.name,
           instrumentValue := s.instrument.value, instrumentCountry := s.instrument.country)
       END AS enriched
FROM t LEFT JOIN state s USING (rid)
"""

REPROCESSED_PARKED_SQL = f"""
WITH {CURRENT_INSTRUMENTS_CTE},
s1 AS (
    SELECT isin FROM instrument_changes
    WHERE isin IS NOT NULL AND changed_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY change_id DESC) = 1
        AND instrument IS NOT NULL
),
parked AS (SELECT t.* FROM trades t WHERE t.isin IS NULL OR t.isin NOT IN (SELECT isin FROM s1))
SELECT p.txn_id, p.isin, c.isin IS NOT NULL AS released,
       c.instrument.name AS instrument_name, c.instrument.value AS instrument_value
FROM parked p LEFT JOIN cit c ON p.isin = c.isin
"""

ASOF_EPOCH_ENRICHED_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS rid FROM trades),
v AS (
    SELECT isin, CAST(epoch AS BIGINT) AS epoch_ms, change_id, instrument
    FROM instrument_changes
    WHERE isin IS NOT NULL AND regexp_full_match(epoch, '[+-]?[0-9]+')
),
m AS (
    SELECT t.rid, v.epoch_ms, v.change_id, v.instrument
    FROM t JOIN v ON t.isin = v.isin AND v.epoch_ms <= epoch_ms(t.event_ts)
    QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY v.epoch_ms DESC, v.change_id DESC) = 1
)
SELECT t.txn_id, t.isin, t.event_ts, coalesce(m.instrument IS NOT NULL, false) AS found,
       m.epoch_ms, m.change_id, m.instrument.instrument_id AS instrument_id,
       m.instrument.name AS instrument_name, m.instrument.value AS instrument_value,
       m.instrument.country AS country
FROM t LEFT JOIN m USING (rid)
"""

TABLE_AS_OF_TRADE_TIME_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS rid FROM trades),
m AS (
    SELECT t.rid, c.instrument
    FROM t JOIN instrument_changes c ON c.isin = t.isin AND c.changed_at <= t.event_ts
    QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY c.changed_at DESC, c.change_id DESC) = 1
)
SELECT t.txn_id, t.isin, t.event_ts, t.amount, t.number,
       coalesce(m.instrument IS NOT NULL, false) AS found,
       m.instrument.instrument_id AS instrument_id, m.instrument.name AS instrument_name,
       m.instrument.value AS instrument_value, m.instrument.country AS country
FROM t LEFT JOIN m USING (rid)
"""


def user_value_transform(facts: DataFrame, table: DataFrame, fact_key: str, fn,
                         out: str = "value") -> DataFrame:
    """Combine each fact with its looked-up instrument through user code.

    ``fn(fact_row, instrument)`` receives the fact's columns as a struct and
    the instrument struct (null on a miss) and returns the new value Column;
    it runs as an expression inside the JVM.
    """
    flagged = lookup_flag(facts, table, fact_key)
    fact = F.struct(*[F.col(c) for c in facts.columns])
    return flagged.select(*facts.columns, "found", fn(fact, F.col("instrument")).alias(out))


def trade_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades combined with their current instrument by user code: the
    trade's price deviation from the instrument's reference value, as an
    absolute difference and in basis points, with the notional."""
    trades = read_trades(spark, data_dir)

    def combine(trade, instrument):
        diff = trade["value"] - instrument["value"]
        bps = F.when(instrument["value"] != 0,
                     (diff / instrument["value"] * 10000).cast("double"))
        return F.struct(trade["txn_id"].alias("id"), trade["isin"].alias("isin"),
                        (trade["value"] * trade["number"]).alias("notional"),
                        diff.alias("price_diff"), bps.alias("price_diff_bps"),
                        instrument["country"].alias("country"))

    combined = user_value_transform(trades, current_table(spark, data_dir), "isin", combine,
                                    out="checked")
    return combined.select(F.col("isin").alias("key"), "found",
                           F.col("checked").alias("value"))


TRADE_PRICES_CHECKED_SQL = f"""
WITH {CURRENT_INSTRUMENTS_CTE}
SELECT t.isin AS key, c.isin IS NOT NULL AS found,
       struct_pack(id := t.txn_id, isin := t.isin, notional := t.value * t.number,
                   price_diff := t.value - c.instrument.value,
                   price_diff_bps := CAST(t.value - c.instrument.value AS DOUBLE)
                                     / nullif(c.instrument.value, 0) * 10000,
                   country := c.instrument.country) AS value
FROM trades t LEFT JOIN cit c ON t.isin = c.isin
"""


# Enriched layout that keeps the transaction's own fields and adds the
# looked-up instrument's id, name and value.
SAME_NAMED_ENRICHED = StructType([
    StructField("txn_id", StringType()), StructField("txnref", StringType()),
    StructField("isin", StringType()), StructField("trade_date", StringType()),
    StructField("amount", MONEY), StructField("number", LongType()),
    StructField("name", StringType()), StructField("value", MONEY),
    StructField("new_key", StringType()), StructField("instrumentId", LongType()),
    StructField("instrumentName", StringType()), StructField("instrumentValue", MONEY),
])


def copy_attribute_columns(df: DataFrame, target: StructType) -> list:
    """Columns projecting ``df`` onto ``target``: same-named columns are
    copied (cast to the target type), fields ``df`` lacks are null."""
    present = set(df.columns)
    return [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields]


def copy_attributes(df: DataFrame, target: StructType) -> DataFrame:
    """``df`` projected onto ``target``; columns the target lacks are dropped."""
    return df.select(*copy_attribute_columns(df, target))


def lookup_by_new_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look trades up by the key carried in their value (new_key) while the
    record keeps its own key (the ISIN); copy the trade's fields and the
    instrument's id, name and value into the enriched layout."""
    trades = read_trades(spark, data_dir)
    looked = lookup_flag(trades, current_table(spark, data_dir), "new_key")
    with_attrs = looked.select(
        "*", F.col("instrument.instrument_id").alias("instrumentId"),
        F.col("instrument.name").alias("instrumentName"),
        F.col("instrument.value").alias("instrumentValue"))
    return with_attrs.select(F.col("isin").alias("key"), "found",
                             F.struct(*copy_attribute_columns(with_attrs, SAME_NAMED_ENRICHED))
                             .alias("enriched"))


NEW_KEY_LOOKUP_SQL = f"""
WITH {CURRENT_INSTRUMENTS_CTE}
SELECT t.isin AS key, c.isin IS NOT NULL AS found,
       struct_pack(txn_id := t.txn_id, txnref := t.txnref, isin := t.isin,
                   trade_date := t.trade_date, amount := t.amount, number := t.number,
                   name := t.name, value := t.value, new_key := t.new_key,
                   instrumentId := c.instrument.instrument_id,
                   instrumentName := c.instrument.name,
                   instrumentValue := c.instrument.value) AS enriched
FROM trades t LEFT JOIN cit c ON t.new_key = c.isin
"""


def asof_inner_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key trades by ISIN and inner-join the instrument table as it stood
    at each trade's time: trades with no live version then are dropped."""
    trades = read_trades(spark, data_dir).where(F.col("isin").isNotNull()).withColumn(
        "key", F.col("isin"))
    joined = table_as_of_trade_time(trades, read_instrument_changes(spark, data_dir))
    return joined.where(F.col("found")).select(
        "key", F.col("txn_id").alias("id"), "event_ts", "amount",
        *flatten_instrument(joined, names=ENRICHED_NAMES))


ASOF_INNER_ENRICHED_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS rid FROM trades WHERE isin IS NOT NULL),
m AS (
    SELECT t.rid, c.instrument
    FROM t JOIN instrument_changes c ON c.isin = t.isin AND c.changed_at <= t.event_ts
    QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY c.changed_at DESC, c.change_id DESC) = 1
)
SELECT t.isin AS key, t.txn_id AS id, t.event_ts, t.amount,
       m.instrument.instrument_id AS instrument_id, m.instrument.name AS instrument_name,
       m.instrument.value AS instrument_value, m.instrument.country AS country
FROM t JOIN m USING (rid) WHERE m.instrument IS NOT NULL
"""
