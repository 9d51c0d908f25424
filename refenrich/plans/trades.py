"""Jobs over the trade stream alone: time normalization, re-keying, prefix
partitioning, validation, deduplication and list views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refenrich.functions.keys import PREFIX_LENGTH, key_bucket, key_concat, key_prefix
from refenrich.functions.times import trade_time_millis
from refenrich.operators.lookup import lookup_prefix
from refenrich.operators.routing import read_routes, write_routes
from refenrich.operators.scans import group_scan
from refenrich.operators.tables import latest_per_key
from refenrich.plans.common import check_accounted, count_by, output_dir
from refenrich.sources.schemas import TRADES
from refenrich.sources.tables import read_table, read_trades

TRADE_COLUMNS = [f.name for f in TRADES.fields]
# Partitions of the prefix partitioner (one per topic partition).
PREFIX_PARTITIONS = 12
# Length of the per-reference list of most recent trades.
RECENT_PER_REF = 10


def normalize_trade_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade time text to epoch milliseconds and their decimal text."""
    trades = read_trades(spark, data_dir)
    ms = trade_time_millis("trade_time")
    return trades.select("txn_id", "trade_time", ms.alias("epoch_ms"),
                         ms.cast("string").alias("epoch_text"))


def rekey_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key trades by ISIN immediately followed by trade date."""
    trades = read_trades(spark, data_dir)
    return trades.select(key_concat("isin", "trade_date").alias("key"),
                         "txn_id", "isin", "trade_date")


def partition_trades_by_prefix(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Assign each trade the partition of its ISIN's five-character prefix
    and write the trades partitioned by it."""
    out = output_dir(spark, "partition_trades_by_prefix", out_dir)
    trades = read_trades(spark, data_dir)
    bucketed = trades.withColumn("bucket", key_bucket("isin", PREFIX_PARTITIONS))
    bucketed.write.mode("overwrite").partitionBy("bucket").parquet(out)
    return spark.read.schema(bucketed.schema).parquet(out).select("txn_id", "isin", "bucket")


def prefix_bucket_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the prefix partitioner spreads trades over its partitions."""
    trades = read_trades(spark, data_dir)
    per_bucket = (trades.select(key_bucket("isin", PREFIX_PARTITIONS).alias("bucket"),
                                key_prefix("isin").alias("prefix"))
                  .groupBy("bucket")
                  .agg(F.count("*").alias("trades"),
                       F.count_distinct("prefix").alias("prefixes")))
    # At most PREFIX_PARTITIONS + 1 rows: the window over all of them is tiny.
    total = F.sum("trades").over(Window.partitionBy())
    return per_bucket.select("bucket", "trades", "prefixes",
                             (F.col("trades") / total).cast("double").alias("share"))


def approx_isins_per_prefix(spark: SparkSession, data_dir: str,
                            rsd: float = 0.01) -> DataFrame:
    """Trades and estimated distinct ISINs per five-character prefix.

    HyperLogLog++ sketches (``approx_count_distinct``) merge on the map side,
    so a hot prefix costs one small sketch per task, not its ISIN list.
    """
    trades = read_trades(spark, data_dir)
    keyed = trades.where(F.length("isin") >= PREFIX_LENGTH).withColumn(
        "prefix", key_prefix("isin"))
    return keyed.groupBy("prefix").agg(
        F.count("*").alias("trades"),
        F.approx_count_distinct("isin", rsd).alias("approx_isins"))


def trade_error_reason() -> Column:
    """Why a trade cannot be processed: missing key, bad trade time, or null."""
    missing_key = F.col("isin").isNull() | (F.trim(F.col("isin")) == "")
    bad_time = trade_time_millis("trade_time").isNull()
    return (F.when(missing_key, F.lit("missing_key"))
            .when(bad_time, F.lit("bad_trade_time")))


def park_failed_trades(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Validate trades; those that would fail are parked with a reason and the
    rest continue to enrichment.  One pass writes both outputs."""
    out = output_dir(spark, "park_failed_trades", out_dir)
    trades = read_trades(spark, data_dir)
    checked = trades.withColumn("error_reason", trade_error_reason()).withColumn(
        "status", F.when(F.col("error_reason").isNull(), F.lit("ok")).otherwise(F.lit("parked")))
    write_routes(checked, out, route="status")
    back = read_routes(spark, out, checked.schema, route="status")
    check_accounted(trades.count(), count_by(back, "status"), "park_failed_trades")
    return back.select("txn_id", "received_at", "status", "error_reason")


def dedupe_trade_redeliveries(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """One row per txn_id: its latest amendment, with the number of distinct
    versions (exact redelivered copies do not count)."""
    out = output_dir(spark, "dedupe_trade_redeliveries", out_dir)
    trades = read_trades(spark, data_dir)
    payload = [c for c in TRADE_COLUMNS if c != "txn_id"]
    # Struct ordering puts null fields lowest, as the tie-break requires.  Rows
    # that tie on received_at, amount and number are told apart by their
    # remaining columns in table order, so the kept row never depends on the
    # order in which tasks see the rows.
    rest = [c for c in payload if c not in ("received_at", "amount", "number")]
    order = F.struct("received_at", "amount", "number", *rest)
    # Exact copies go first (aggregated on the map side, so a record copied
    # many times is reduced before the shuffle); each remaining row is a
    # distinct version of its transaction.
    distinct_rows = trades.dropDuplicates()
    latest = distinct_rows.groupBy("txn_id").agg(
        F.max_by(F.struct(*payload), order).alias("_r"),
        F.count("*").alias("versions"))
    result = latest.select("txn_id", *[F.col(f"_r.{c}").alias(c) for c in payload],
                           "versions")
    result.write.mode("overwrite").parquet(out)
    return spark.read.schema(result.schema).parquet(out)


def _list_element(c: str = "") -> list[Column]:
    return [F.col(c + x) for x in ("txn_id", "isin", "amount", "number", "received_at")]


def trade_list_view(trades: DataFrame) -> DataFrame:
    """Per txnref, its trades in arrival order (received_at, txn_id, amount
    with nulls first), repeats kept.

    ``collect_list`` merges partial lists on the map side; sorting on a key
    struct whose first fields are the order gives arrival order, with null
    amounts first as struct ordering puts null fields lowest.
    """
    keyed = trades.where(F.col("txnref").isNotNull()).select(
        "txnref", F.struct(F.col("received_at").alias("o1"), F.col("txn_id").alias("o2"),
                           F.col("amount").alias("o3"), *_list_element()).alias("e"))
    view = keyed.groupBy("txnref").agg(F.sort_array(F.collect_list("e")).alias("_l"))
    elements = F.transform("_l", lambda e: F.struct(
        e["txn_id"].alias("txn_id"), e["isin"].alias("isin"), e["amount"].alias("amount"),
        e["number"].alias("number"), e["received_at"].alias("received_at")))
    return view.select("txnref", elements.alias("trades"),
                       F.size("_l").cast("bigint").alias("n_trades"))


def list_view_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-reference list view read element by element with positions.

    Positions are ranks in arrival order within each reference, computed
    without building the lists and without sorting a whole reference in one
    task (see ``operators.scans``).  Rows tied on the arrival order are
    interchangeable; isin and number break the tie so positions never depend
    on the order tasks see rows.
    """
    trades = read_trades(spark, data_dir).where(F.col("txnref").isNotNull()).select(
        "txnref", *_list_element())
    order = [F.col("received_at").asc(), F.col("txn_id").asc(), F.col("amount").asc_nulls_first(),
             F.col("isin").asc_nulls_first(), F.col("number").asc_nulls_first()]
    positioned = group_scan(trades, "txnref", F.date_trunc("day", "received_at"), order, position="pos")
    return positioned.select("txnref", F.col("pos").cast("int").alias("pos"), *_list_element())


def recent_trades_per_ref(spark: SparkSession, data_dir: str,
                          keep: int = RECENT_PER_REF) -> DataFrame:
    """Per txnref, its ``keep`` most recently arrived trades, ranked.

    A rank filter on a window lets Spark keep only the top rows of each
    reference in every task before the shuffle, so a hot reference moves at
    most ``keep`` rows per task.
    """
    trades = read_trades(spark, data_dir).where(F.col("txnref").isNotNull())
    w = Window.partitionBy("txnref").orderBy(
        F.col("received_at").desc(), F.col("txn_id").desc(), F.col("amount").desc_nulls_last(),
        F.col("isin").desc_nulls_last(), F.col("number").desc_nulls_last())
    ranked = trades.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= keep)
    return ranked.select("txnref", F.col("rank").cast("int").alias("rank"), "txn_id", "isin",
                         "amount", "received_at")


def map_values(records: DataFrame, key: str, value: Column, fn) -> DataFrame:
    """Rewrite each record's value with ``fn`` (a Column -> Column function,
    the user code) and keep its key."""
    return records.select(F.col(key).alias("key"), fn(value).alias("value"))


def map_trade_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades keyed by txn_id whose value is rewritten by user code: here the
    value gains its notional (price x quantity) and a normalized ISIN."""
    trades = read_trades(spark, data_dir)
    value = F.struct("isin", "amount", "number", "value")

    def rewrite(v: Column) -> Column:
        return F.struct(F.upper(F.trim(v["isin"])).alias("isin"), v["amount"].alias("amount"),
                        v["number"].alias("number"), v["value"].alias("value"),
                        (v["value"] * v["number"]).alias("notional"))

    return map_values(trades, "txn_id", value, rewrite)


def prefix_value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each trade record's value with the store entry kept under the
    first five characters of its key (the ISIN), null on a miss.

    The store is the issuer table: per five-character ISIN prefix the issuer of
    its newest update, absent when that update deleted it.
    """
    trades = read_trades(spark, data_dir)
    updates = read_table(spark, data_dir, "issuer_updates")
    store = (latest_per_key(updates, "prefix", "update_id").where(F.col("issuer").isNotNull())
             .select(F.col("prefix").alias("key"), F.col("issuer").alias("value")))
    records = trades.select("txn_id", F.col("isin").alias("record_key"))
    looked = lookup_prefix(records, store, "record_key", PREFIX_LENGTH, out="value")
    return looked.select("txn_id", F.col("record_key").alias("key"), "value")


# Expected-result SQL (DuckDB dialect) for the jobs above.

# Java string hash of the first five UTF-16 units of text x, folded to a
# partition number: sum of unit_i * 31^(4-i) reduced to signed 32 bits.
JAVA_PREFIX_BUCKET_SQL = """
    CASE WHEN length({x}) >= 5 THEN CAST(abs(
        ((unicode(substr({x},1,1)) * 923521 + unicode(substr({x},2,1)) * 29791
          + unicode(substr({x},3,1)) * 961 + unicode(substr({x},4,1)) * 31
          + unicode(substr({x},5,1)) + 2147483648) % 4294967296) - 2147483648) % {n} AS INTEGER)
    END"""

REWRITTEN_VALUES_SQL = """
SELECT txn_id AS key, struct_pack(isin := upper(trim(isin)), amount := amount, number := number, value := value,
                                  notional := value * number) AS value
FROM trades
"""

PREFIX_ISSUERS_SQL = """
WITH newest AS (SELECT prefix, arg_max(struct_pack(issuer := issuer), update_id).issuer AS issuer
                FROM issuer_updates WHERE prefix IS NOT NULL GROUP BY prefix)
SELECT txn_id, isin AS key, issuer AS value
FROM trades LEFT JOIN newest ON length(isin) >= 5 AND substr(isin, 1, 5) = prefix
"""

TRADE_TIMES_SQL = r"""
SELECT txn_id, trade_time,
       CASE WHEN regexp_full_match(trade_time,
                 '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{3}')
            THEN epoch_ms(try_strptime(trade_time, '%d-%b-%Y %H.%M.%S.%g')) END AS epoch_ms,
       CAST(CASE WHEN regexp_full_match(trade_time,
                 '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{3}')
            THEN epoch_ms(try_strptime(trade_time, '%d-%b-%Y %H.%M.%S.%g')) END AS VARCHAR)
           AS epoch_text
FROM trades
"""

COMPOSITE_KEYS_SQL = """
SELECT isin || trade_date AS key, txn_id, isin, trade_date FROM trades
"""

PREFIX_PARTITIONS_SQL = ("SELECT txn_id, isin, "
                         + JAVA_PREFIX_BUCKET_SQL.format(x="isin", n=12)
                         + " AS bucket FROM trades")

BUCKET_SKEW_SQL = ("WITH b AS (SELECT "
                   + JAVA_PREFIX_BUCKET_SQL.format(x="isin", n=12)
                   + """ AS bucket, CASE WHEN length(isin) >= 5 THEN substr(isin, 1, 5) END AS prefix
   FROM trades)
SELECT bucket, count(*) AS trades, count(DISTINCT prefix) AS prefixes,
       count(*) / (SELECT count(*) FROM trades) AS share
FROM b GROUP BY bucket""")

PARKED_FAILED_SQL = r"""
SELECT txn_id, received_at,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'parked' END AS status, reason AS error_reason
FROM (SELECT *, CASE
    WHEN isin IS NULL OR trim(isin, ' ') = '' THEN 'missing_key'
    WHEN NOT coalesce(regexp_full_match(trade_time,
             '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{3}'), false)
         OR try_strptime(trade_time, '%d-%b-%Y %H.%M.%S.%g') IS NULL THEN 'bad_trade_time'
    END AS reason FROM trades)
"""

LATEST_AMENDMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trades)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY txn_id) AS versions,
           row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC,
                              amount DESC NULLS LAST, number DESC NULLS LAST,
                              txnref DESC NULLS LAST, isin DESC NULLS LAST,
                              trade_date DESC NULLS LAST, trade_time DESC NULLS LAST,
                              name DESC NULLS LAST, value DESC NULLS LAST,
                              new_key DESC NULLS LAST, event_ts DESC NULLS LAST) AS rn
    FROM d) WHERE rn = 1
"""

LIST_VIEW_SQL = """
SELECT txnref,
       list(struct_pack(txn_id := txn_id, isin := isin, amount := amount, number := number,
                        received_at := received_at)
            ORDER BY received_at, txn_id, amount NULLS FIRST, isin NULLS FIRST,
                     number NULLS FIRST) AS trades,
       count(*) AS n_trades
FROM trades WHERE txnref IS NOT NULL GROUP BY txnref
"""

LIST_ELEMENTS_SQL = """
SELECT txnref, CAST(row_number() OVER (PARTITION BY txnref ORDER BY received_at, txn_id,
                                       amount NULLS FIRST, isin NULLS FIRST,
                                       number NULLS FIRST) - 1 AS INTEGER) AS pos,
       txn_id, isin, amount, number, received_at
FROM trades WHERE txnref IS NOT NULL
"""

RECENT_PER_REF_SQL = """
SELECT txnref, CAST(rk AS INTEGER) AS rank, txn_id, isin, amount, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY txnref ORDER BY received_at DESC, txn_id DESC,
                                 amount DESC NULLS LAST, isin DESC NULLS LAST,
                                 number DESC NULLS LAST) AS rk
    FROM trades WHERE txnref IS NOT NULL) WHERE rk <= 10
"""


def trade_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User transform emitting zero or more records per trade.

    A trade whose new_key names another ISIN is a switch and yields two legs:
    out of its ISIN (quantity negated) and into new_key.  Any other trade
    with an ISIN yields one leg; a trade without an ISIN yields none.  The
    transform is an array expression exploded in the JVM.
    """
    trades = read_trades(spark, data_dir)

    def leg(isin, quantity, side):
        return F.struct(isin.alias("isin"), quantity.alias("quantity"), F.lit(side).alias("side"))

    switch = F.col("new_key").isNotNull() & (F.col("new_key") != F.col("isin"))
    legs = (F.when(F.col("isin").isNull(), F.array().cast(
                "array<struct<isin:string,quantity:bigint,side:string>>"))
            .when(switch, F.array(leg(F.col("isin"), -F.col("number"), "out"),
                                  leg(F.col("new_key"), F.col("number"), "in")))
            .otherwise(F.array(leg(F.col("isin"), F.col("number"), "single"))))
    exploded = trades.select("txn_id", F.posexplode(legs).alias("leg", "l"))
    return exploded.select("txn_id", F.col("leg").cast("int").alias("leg"), "l.isin",
                           "l.quantity", "l.side")


TRADE_LEGS_SQL = """
SELECT txn_id, 0 AS leg, isin, -number AS quantity, 'out' AS side FROM trades
WHERE isin IS NOT NULL AND new_key IS NOT NULL AND new_key <> isin
UNION ALL
SELECT txn_id, 1, new_key, number, 'in' FROM trades
WHERE isin IS NOT NULL AND new_key IS NOT NULL AND new_key <> isin
UNION ALL
SELECT txn_id, 0, isin, number, 'single' FROM trades
WHERE isin IS NOT NULL AND NOT coalesce(new_key IS NOT NULL AND new_key <> isin, false)
"""
