"""Keeping enriched data right over time: summaries of orders as they stand
after amendments, triage of parked trades, refreshes of a stored table, and
the comparison of two sources of instruments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from refenrich.functions.times import utc_timestamp
from refenrich.operators.folds import Fold, fold_groups
from refenrich.operators.lookup import lookup_flag, lookup_misses
from refenrich.operators.routing import read_routes, write_routes
from refenrich.operators.tables import (
    INSTRUMENT_FIELDS, current_instruments, flatten_instrument, latest_per_key,
)
from refenrich.plans.common import current_table, output_dir
from refenrich.plans.enrichment import CURRENT_INSTRUMENTS_CTE
from refenrich.sources.schemas import MONEY, TRADES
from refenrich.sources.tables import read_instrument_changes, read_table, read_trades
from refenrich.streaming.jobs import TOPIC_INSTRUMENT_TABLE_SQL, decoded_instrument_updates

# Columns that tell amendments of a transaction apart, the most telling first.
AMENDMENT_ORDER = ["received_at", "amount", "number"]
AMENDMENT_ORDER += [c for c in TRADES.names if c not in ("txn_id", *AMENDMENT_ORDER)]


def latest_amendments(trades: DataFrame) -> DataFrame:
    """The last received row of each txn_id; ties go to the greatest values,
    nulls being lowest."""
    latest = trades.groupBy("txn_id").agg(F.max(F.struct(*AMENDMENT_ORDER)).alias("last"))
    return latest.select("txn_id", "last.*").select(TRADES.names)


def _plus(one: Column, other: Column) -> Column:
    return F.coalesce(one + other, one, other)


def _one_fill(trade: Column) -> dict[str, Column]:
    priced = trade["value"].isNotNull() & trade["number"].isNotNull()
    return {"fills": F.lit(1), "quantity": trade["number"], "consideration": trade["amount"],
            "paid": trade["value"] * trade["number"], "priced": F.when(priced, trade["number"]),
            "first_trade_at": trade["event_ts"], "last_trade_at": trade["event_ts"]}


def _both(one, other) -> Column:
    rules = {"first_trade_at": F.least, "last_trade_at": F.greatest}
    return F.struct(*[rules.get(name, _plus)(one[name], other[name]).alias(name) for name in FILL_STATE])


FILL_STATE = {"fills": "bigint", "quantity": "decimal(38,0)", "consideration": "decimal(28,2)",
              "paid": "decimal(38,2)", "priced": "decimal(38,0)",
              "first_trade_at": "timestamp", "last_trade_at": "timestamp"}


def fill_rules() -> Fold:
    """Sums up the fills of an order: how many, quantity, consideration, average
    price over the priced fills, and when the first and last took place."""
    def finish(state: Column) -> Column:
        price = F.when(state["priced"] != 0, state["paid"].cast("double") / state["priced"].cast("double"))
        return F.struct(*[state[c].alias(c) for c in ("fills", "quantity", "consideration")],
                        price.alias("avg_price"), state["first_trade_at"].alias("first_trade_at"),
                        state["last_trade_at"].alias("last_trade_at"))

    return Fold(state=f"struct<{','.join(f'{name}:{kind}' for name, kind in FILL_STATE.items())}>",
                start=F.struct(F.lit(0).alias("fills"), *[F.lit(None).alias(c) for c in list(FILL_STATE)[1:]]),
                add=lambda state, trade: _both(state, _one_fill(trade)), merge=_both, finish=finish)


def order_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary of fills per client order reference, from the latest
    amendment of each transaction; redelivered copies change nothing."""
    fills = latest_amendments(read_trades(spark, data_dir)).where(F.col("txnref").isNotNull()).select(
        "txnref", "number", "amount", "value", "event_ts")
    return fold_groups(fills, "txnref", fill_rules(), "order").select("txnref", "order.*")


def is_isin(text: Column) -> Column:
    """Whether text is an ISIN with a right check digit: a Luhn sum over its
    characters, letters counting from A = 10."""
    digits = F.array_join(F.transform(F.split(text, ""), lambda c: F.conv(c, 36, 10)), "")
    return F.when(text.rlike(r"^[A-Z]{2}[A-Z0-9]{9}[0-9]\z"), F.call_function("luhn_check", digits)).otherwise(False)


def triage_parked_trades(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Say of each trade without a current instrument what can be done.

    'repaired' trades are found once spaces around the ISIN are dropped and
    letters are upper case; they go to the enriched output with their
    instrument.  'unlisted' ones have a valid ISIN and wait for its listing,
    'malformed' ones never match; both stay parked with their verdict.
    """
    out = output_dir(spark, "triage_parked_trades", out_dir)
    table = current_table(spark, data_dir)
    parked = lookup_misses(read_trades(spark, data_dir), table, "isin").withColumn(
        "clean_isin", F.upper(F.trim("isin")))
    looked = lookup_flag(parked.withColumnsRenamed({"name": "book", "value": "price"}), table, "clean_isin")
    verdict = (F.when(F.col("found"), "repaired").when(is_isin(F.col("clean_isin")), "unlisted")
               .otherwise("malformed"))
    judged = looked.select("*", verdict.alias("verdict"), *flatten_instrument(looked),
                           F.when(F.col("found"), "enriched").otherwise("parked").alias("route")
                           ).drop("found", "instrument")
    write_routes(judged, out)
    return read_routes(spark, out, judged.schema).select(
        "txn_id", "isin", "clean_isin", "verdict", *INSTRUMENT_FIELDS)


ENRICHED_ROW = StructType([
    StructField("txn_id", StringType()), StructField("isin", StringType()),
    StructField("amount", MONEY), StructField("number", LongType()),
    StructField("found", BooleanType()), StructField("name", StringType()),
    StructField("value", MONEY), StructField("country", StringType()),
])


def enriched_transactions(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """The latest amendment of each transaction with its current instrument."""
    latest = latest_amendments(trades).select("txn_id", "isin", "amount", "number")
    looked = lookup_flag(latest, current_instruments(changes, ("instrument",)), "isin")
    return looked.select("txn_id", "isin", "amount", "number", "found",
                         *[F.col(f"instrument.{c}").alias(c) for c in ("name", "value", "country")])


def refresh_enriched_table(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-16T00:00:00Z",
                           out_dir: str | None = None) -> DataFrame:
    """Bring a stored table of enriched trades up to date; return what changed.

    The table is first stored as of ``cutoff``.  Only transactions with a later
    trade row, or whose instrument changed later, are then enriched again, and
    of these only new and different ones are written, as the table's next
    refresh; readers take the last refresh of each transaction.
    """
    out = output_dir(spark, "refresh_enriched_table", out_dir)
    trades, changes = read_trades(spark, data_dir), read_instrument_changes(spark, data_dir)
    # A row without a time was not there before the cutoff.
    early_trade, early_change = (F.coalesce(F.col(c) < utc_timestamp(cutoff), F.lit(False))
                                 for c in ("received_at", "changed_at"))
    before = enriched_transactions(trades.where(early_trade), changes.where(early_change))
    before.write.mode("overwrite").parquet(f"{out}/table/refresh=0")
    old = spark.read.schema(before.schema).parquet(f"{out}/table/refresh=0")
    changed = changes.where(~early_change).select("isin").distinct()
    touched = (trades.where(~early_trade).select("txn_id")
               .union(old.join(changed, "isin", "left_semi").select("txn_id"))
               .select(F.col("txn_id").alias("touched")).distinct())
    again = trades.join(touched, F.col("txn_id").eqNullSafe(F.col("touched")), "left_semi")
    new, was = enriched_transactions(again, changes).alias("new"), old.alias("was")
    same = F.lit(True)
    for name in ENRICHED_ROW.names:
        same &= F.col(f"new.{name}").eqNullSafe(F.col(f"was.{name}"))
    action = F.when(F.col("was.found").isNull(), "insert").when(~same, "update")
    result = (new.join(was, F.col("new.txn_id").eqNullSafe(F.col("was.txn_id")), "left")
              .select("new.txn_id", action.alias("action"), *[f"new.{c}" for c in ENRICHED_ROW.names[1:]])
              .where(F.col("action").isNotNull()))
    result.write.mode("overwrite").parquet(f"{out}/table/refresh=1")
    return spark.read.schema(result.schema).parquet(f"{out}/table/refresh=1")


def read_refreshed_table(spark: SparkSession, out: str) -> DataFrame:
    """The table that :func:`refresh_enriched_table` keeps in ``out``, as of its last refresh."""
    schema = StructType([*ENRICHED_ROW.fields, StructField("refresh", LongType())])
    return latest_per_key(spark.read.schema(schema).parquet(f"{out}/table"), "txn_id", "refresh").drop("refresh")


def reconcile_instrument_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the instrument table of the topic with that of the changelog.

    Each key of either is 'same', 'differs' (with the fields that do),
    'topic_only' or 'changelog_only'.
    """
    updates = decoded_instrument_updates(read_table(spark, data_dir, "topic_messages"))
    # Rejected records have no order and are passed over.  A filter on the
    # status would parse the JSON again for each reference to it.
    order = F.when(F.col("status") != "rejected", F.struct("offset", "partition"))
    row = F.struct("deleted", F.col("instrumentId").alias("instrument_id"), "name", "value", "country")
    topic = (updates.where(F.col("key").isNotNull()).groupBy("key").agg(F.max_by(row, order).alias("topic"))
             .where(~F.col("topic.deleted")))
    both = topic.join(current_table(spark, data_dir), F.col("key") == F.col("isin"), "full")
    paired = F.col("key").isNotNull() & F.col("isin").isNotNull()
    differing = F.array_compact(F.array(*[
        F.when(paired & ~F.col(f"topic.{c}").eqNullSafe(F.col(f"instrument.{c}")), F.lit(c))
        for c in INSTRUMENT_FIELDS]))
    status = (F.when(F.col("isin").isNull(), "topic_only").when(F.col("key").isNull(), "changelog_only")
              .when(F.size("differing") == 0, "same").otherwise("differs"))
    return both.withColumn("differing", differing).select(
        F.coalesce("key", "isin").alias("isin"), status.alias("status"), "differing")


# Reference SQL (DuckDB dialect, tables as views under their names).

_LATEST = """
    SELECT * FROM {rows} QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY
        received_at DESC NULLS LAST, amount DESC NULLS LAST, number DESC NULLS LAST,
        txnref DESC NULLS LAST, isin DESC NULLS LAST, trade_date DESC NULLS LAST,
        trade_time DESC NULLS LAST, name DESC NULLS LAST, value DESC NULLS LAST,
        new_key DESC NULLS LAST, event_ts DESC NULLS LAST) = 1"""
LATEST_AMENDMENTS = _LATEST.format(rows="trades")

ORDER_FILLS_SQL = f"""
SELECT txnref, count(*) AS fills, CAST(sum(number) AS DECIMAL(38,0)) AS quantity,
       CAST(sum(amount) AS DECIMAL(28,2)) AS consideration,
       CAST(sum(value * number) AS DOUBLE)
           / nullif(CAST(sum(number) FILTER (value IS NOT NULL) AS DOUBLE), 0) AS avg_price,
       min(event_ts) AS first_trade_at, max(event_ts) AS last_trade_at
FROM ({LATEST_AMENDMENTS}) WHERE txnref IS NOT NULL GROUP BY txnref
"""

PARKED_VERDICTS_SQL = f"""
WITH {CURRENT_INSTRUMENTS_CTE},
parked AS (
    SELECT txn_id, isin, upper(trim(isin, ' ')) AS clean_isin FROM trades
    WHERE isin IS NULL OR isin NOT IN (SELECT isin FROM cit)
),
digits AS (
    SELECT *, reverse(array_to_string(
        [CASE WHEN c BETWEEN 'A' AND 'Z' THEN CAST(ascii(c) - 55 AS VARCHAR) ELSE c END
         for c in string_split(clean_isin, '')], '')) AS d
    FROM parked
),
sums AS (
    SELECT *, list_sum([CASE WHEN i % 2 = 1 THEN TRY_CAST(d[i] AS INTEGER)
                             ELSE TRY_CAST(d[i] AS INTEGER) * 2 // 10 + TRY_CAST(d[i] AS INTEGER) * 2 % 10 END
                        for i in range(1, length(d) + 1)]) AS luhn
    FROM digits
)
SELECT s.txn_id, s.isin, s.clean_isin,
       CASE WHEN c.isin IS NOT NULL THEN 'repaired'
            WHEN regexp_full_match(s.clean_isin, '[A-Z]{{2}}[A-Z0-9]{{9}}[0-9]') AND s.luhn % 10 = 0
            THEN 'unlisted' ELSE 'malformed' END AS verdict,
       c.instrument.instrument_id AS instrument_id, c.instrument.name AS name,
       c.instrument.value AS value, c.instrument.country AS country
FROM sums s LEFT JOIN cit c ON s.clean_isin = c.isin
"""

_ENRICHED = """
    SELECT t.txn_id, t.isin, t.amount, t.number, c.instrument IS NOT NULL AS found,
           c.instrument.name AS name, c.instrument.value AS value, c.instrument.country AS country
    FROM ({latest}) t LEFT JOIN (
        SELECT isin, instrument FROM {changes}
        QUALIFY row_number() OVER (PARTITION BY isin ORDER BY change_id DESC) = 1
    ) c ON t.isin = c.isin"""

REFRESHED_TRADES_SQL = f"""
WITH early_trades AS (SELECT * FROM trades WHERE received_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'),
early_changes AS (SELECT * FROM instrument_changes WHERE changed_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'),
was AS ({_ENRICHED.format(latest=_LATEST.format(rows='early_trades'), changes='early_changes')}),
new AS ({_ENRICHED.format(latest=_LATEST.format(rows='trades'), changes='instrument_changes')})
SELECT n.txn_id, CASE WHEN w.found IS NULL THEN 'insert' ELSE 'update' END AS action,
       n.isin, n.amount, n.number, n.found, n.name, n.value, n.country
FROM new n LEFT JOIN was w ON n.txn_id IS NOT DISTINCT FROM w.txn_id
WHERE w.found IS NULL OR (n.isin, n.amount, n.number, n.found, n.name, n.value, n.country)
    IS DISTINCT FROM (w.isin, w.amount, w.number, w.found, w.name, w.value, w.country)
"""

RECONCILED_INSTRUMENTS_SQL = f"""
WITH {CURRENT_INSTRUMENTS_CTE},
topic AS ({TOPIC_INSTRUMENT_TABLE_SQL}),
pairs AS (
    SELECT t.key AS key, c.isin AS isin, [x for x in [
        CASE WHEN t.instrumentId IS DISTINCT FROM c.instrument.instrument_id THEN 'instrument_id' END,
        CASE WHEN t.name IS DISTINCT FROM c.instrument.name THEN 'name' END,
        CASE WHEN t.value IS DISTINCT FROM c.instrument.value THEN 'value' END,
        CASE WHEN t.country IS DISTINCT FROM c.instrument.country THEN 'country' END]
        if x IS NOT NULL] AS differing
    FROM topic t FULL JOIN cit c ON t.key = c.isin
)
SELECT coalesce(key, isin) AS isin,
       CASE WHEN isin IS NULL THEN 'topic_only' WHEN key IS NULL THEN 'changelog_only'
            WHEN len(differing) = 0 THEN 'same' ELSE 'differs' END AS status,
       CASE WHEN key IS NULL OR isin IS NULL THEN [] ELSE differing END AS differing
FROM pairs
"""
