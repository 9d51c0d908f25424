"""A star schema of trades, their instrument versions and their issuers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.functions.keys import PREFIX_LENGTH
from refenrich.operators.skew import hot_keys, salted_repartition
from refenrich.operators.tables import flatten_instrument, latest_per_key
from refenrich.operators.temporal import DAY_MICROS, asof_join
from refenrich.plans.common import output_dir
from refenrich.plans.upkeep import LATEST_AMENDMENTS, latest_amendments
from refenrich.sources.tables import read_instrument_changes, read_table, read_trades

FACT_COLUMNS = ["txn_id", "txnref", "isin", "event_ts", "amount", "number", "value", "change_id", "update_id"]


def write_bucketed(rows: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Save ``rows`` at ``path`` as a catalog table whose files are dealt by ``key``.

    Tables bucketed alike join on the key without a shuffle.  A key that holds
    a large share of the rows is spread over several files of its bucket.
    """
    (salted_repartition(rows, key, hot_keys(rows, key)).drop("_salt").write.mode("overwrite")
     .bucketBy(buckets, key).option("path", path).saveAsTable(table))
    return rows.sparkSession.table(table)


def trade_facts(trades: DataFrame, changes: DataFrame, issuers: DataFrame) -> DataFrame:
    """The latest trades, each with the change that made its instrument version
    and the update that made its issuer entry, null if deleted or missing."""
    versions = changes.where(F.col("isin").isNotNull())
    linked = asof_join(latest_amendments(trades), versions, fact_key=F.col("isin"),
                       fact_time=F.unix_micros("event_ts"), version_key=F.col("isin"),
                       version_start=F.unix_micros("changed_at"), version_order=F.col("change_id"),
                       payload=F.when(F.col("instrument").isNotNull(), F.col("change_id")),
                       bucket_width=DAY_MICROS, out="change_id")
    entries = (latest_per_key(issuers, "prefix", "update_id")
               .where(F.col("issuer").isNotNull() & (F.length("prefix") == PREFIX_LENGTH)).select("prefix", "update_id"))
    return (linked.join(entries, F.substring("isin", 1, PREFIX_LENGTH) == F.col("prefix"), "left")
            .select(FACT_COLUMNS))


def check_links(facts: DataFrame, dimension: DataFrame, link: str) -> None:
    """Fail if a fact names a row that its dimension lacks."""
    broken = facts.where(F.col(link).isNotNull()).join(dimension, link, "left_anti").count()
    if broken:
        raise RuntimeError(f"{broken} facts have a {link} that is not in its dimension")


def load_trade_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         name: str | None = None, buckets: int = 32) -> DataFrame:
    """Load the tables <name>_trades, <name>_instruments and <name>_issuers.

    Facts and instrument versions are bucketed by ISIN, so that reports join
    them on isin and change_id without a shuffle, once
    spark.sql.requireAllClusterKeysForCoPartition is false.  Every link of a
    fact is checked.
    """
    out = output_dir(spark, "load_trade_warehouse", out_dir)
    name = name or f"warehouse_{uuid.uuid4().hex}"
    changes, issuers = read_instrument_changes(spark, data_dir), read_table(spark, data_dir, "issuer_updates")
    versions = write_bucketed(changes.select("change_id", "isin", "epoch", "changed_at", *flatten_instrument(changes)),
                              f"{name}_instruments", f"{out}/instruments", "isin", buckets)
    issuers.write.mode("overwrite").option("path", f"{out}/issuers").saveAsTable(f"{name}_issuers")
    facts = write_bucketed(trade_facts(read_trades(spark, data_dir), changes, issuers),
                           f"{name}_trades", f"{out}/trades", "isin", buckets)
    check_links(facts, versions.select("change_id", "isin"), "change_id")
    check_links(facts, spark.table(f"{name}_issuers"), "update_id")
    return facts.select(FACT_COLUMNS)


TRADE_FACTS_SQL = f"""
WITH t AS ({LATEST_AMENDMENTS}),
versions AS (
    SELECT t.txn_id, c.change_id, c.instrument
    FROM t JOIN instrument_changes c ON c.isin = t.isin AND c.changed_at <= t.event_ts
    QUALIFY row_number() OVER (PARTITION BY t.txn_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1
),
issuers AS (
    SELECT * FROM issuer_updates WHERE prefix IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY update_id DESC) = 1
)
SELECT t.txn_id, t.txnref, t.isin, t.event_ts, t.amount, t.number, t.value, v.change_id, i.update_id
FROM t LEFT JOIN versions v ON t.txn_id = v.txn_id AND v.instrument IS NOT NULL
LEFT JOIN issuers i ON i.prefix = left(t.isin, 5) AND length(t.isin) >= 5 AND i.issuer IS NOT NULL
"""
