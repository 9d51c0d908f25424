"""Physical plans: joins are equi-joins, scalar work stays in the JVM, and
filters and column choices reach the Parquet scan."""

import pytest
from pyspark.sql import functions as F

from oracle import plan_text
from refenrich.functions.keys import key_bucket
from refenrich.functions.times import trade_time_millis
from refenrich.operators.temporal import interval_join
from refenrich.plans import enrichment, reports, trades
from refenrich.sources.schemas import TRADE_EVENT_VALUE
from refenrich.sources.tables import read_instrument_changes, read_topic_messages, read_trades
from refenrich.sources.topics import decode_topic

BAD_JOINS = ("NestedLoopJoin", "CartesianProduct")
PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython")


def _jobs(spark, d):
    t = read_trades(spark, d)
    return {
        "enrich": enrichment.enrich_trades(t, enrichment.current_table(spark, d)),
        "asof": enrichment.table_as_of_trade_time(t, read_instrument_changes(spark, d)),
        "window": interval_join(
            t.select("txn_id", "isin", "event_ts"),
            read_instrument_changes(spark, d).select(F.col("isin").alias("c_isin"), "changed_at"),
            left_key="isin", right_key="c_isin", left_time="event_ts", right_time="changed_at",
            before_s=300, after_s=300),
        "reconciliation": reports.enrichment_daily_reconciliation(spark, d),
        "reasons": reports.parked_reason_breakdown(spark, d),
        "skew": trades.prefix_bucket_skew(spark, d),
        "decode": decode_topic(read_topic_messages(spark, d), TRADE_EVENT_VALUE),
        "scalars": t.select(trade_time_millis("trade_time"), key_bucket("isin", 12)),
    }


@pytest.mark.parametrize("name", ["enrich", "asof", "window", "reconciliation", "reasons",
                                  "skew", "decode", "scalars"])
def test_no_nested_loops_or_python_rows(spark, sf_dir, name):
    plan = plan_text(_jobs(spark, sf_dir)[name])
    assert not any(b in plan for b in BAD_JOINS), plan
    assert not any(p in plan for p in PYTHON_EVAL), plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf_dir):
    df = read_trades(spark, sf_dir).where(F.col("isin") == "X").select("txn_id", "isin")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(isin), EqualTo(isin,X)]" in plan
    assert "ReadSchema: struct<txn_id:string,isin:string>" in plan


def test_small_lookup_table_is_broadcast_and_large_one_is_not(spark, sf_dir):
    t = read_trades(spark, sf_dir)
    plan = plan_text(enrichment.enrich_trades(t, enrichment.current_table(spark, sf_dir)))
    assert "BroadcastHashJoin" in plan
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(enrichment.enrich_trades(t, enrichment.current_table(spark, sf_dir)))
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
