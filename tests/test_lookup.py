from collections import Counter

from pyspark.sql import functions as F

from refenrich.operators.lookup import (
    lookup_flag, lookup_inner, lookup_misses, lookup_null_on_miss, lookup_prefix,
)
from refenrich.operators.routing import first_match_route
from oracle import plan_text

TABLE = "isin string, instrument struct<instrument_id:bigint,name:string,value:decimal(18,2),country:string>"


def test_found_and_parked_routing(spark):
    table = spark.createDataFrame([("key1", (1, "one", None, None)), ("key2", (2, None, None, None))],
                                  TABLE)
    facts = spark.createDataFrame([("t1", "key1"), ("t2", "key2"), ("t3", "key3"), ("t4", None)],
                                  "txn string, isin string")
    flagged = {r.txn: r.found for r in lookup_flag(facts, table, "isin").collect()}
    assert flagged == {"t1": True, "t2": True, "t3": False, "t4": False}
    assert sorted(r.txn for r in lookup_inner(facts, table, "isin").collect()) == ["t1", "t2"]
    assert sorted(r.txn for r in lookup_misses(facts, table, "isin").collect()) == ["t3", "t4"]
    nulls = lookup_null_on_miss(facts, table, "isin", F.col("instrument.name"))
    assert {r.txn: r.enriched for r in nulls.collect()} == {"t1": "one", "t2": None,
                                                           "t3": None, "t4": None}


def test_all_null_attributes_still_found(spark):
    table = spark.createDataFrame([("k", (None, None, None, None))], TABLE)
    facts = spark.createDataFrame([("k",)], "isin string")
    row = lookup_flag(facts, table, "isin").first()
    assert row.found is True and row.instrument.name is None


def test_prefix_lookup(spark):
    store = spark.createDataFrame([("US037", "x")], "key string, value string")
    facts = spark.createDataFrame([("US0378331005",), ("US0",), (None,)], "k string")
    got = sorted((r.k or "", r.looked_up or "") for r in
                 lookup_prefix(facts, store, "k", 5).collect())
    assert got == [("", ""), ("US0", ""), ("US0378331005", "x")]


def test_first_match_route(spark):
    df = spark.createDataFrame([(1,), (5,), (10,)], "n int")
    route = first_match_route((F.col("n") > 3, "big"), (F.col("n") > 0, "small"))
    got = [r.r for r in df.select(route.alias("r")).collect()]
    assert got == ["small", "big", "big"]
    none = first_match_route((F.col("n") > 100, "huge"))
    assert [r.r for r in df.select(none.alias("r")).collect()] == [None, None, None]


def test_lookups_plan_equi_joins(spark):
    table = spark.createDataFrame([("key1", (1, "one", None, None))], TABLE)
    facts = spark.createDataFrame([("t1", "key1")], "txn string, isin string")
    store = spark.createDataFrame([("US037", "x")], "key string, value string")
    for df in (lookup_flag(facts, table, "isin"), lookup_prefix(facts, store, "isin", 5)):
        plan = plan_text(df)
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_null_keys_are_spread_over_tasks(spark):
    facts = spark.range(4000).selectExpr("id", "if(id < 0, 'A', null) as isin")
    table = spark.createDataFrame([("A", 1)], "isin string, instrument int").groupBy("isin").agg(F.max("instrument").alias("instrument"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        looked = lookup_flag(facts, table, "isin").select("instrument", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    sizes = Counter(row.task for row in looked)
    assert len(looked) == 4000 and max(sizes.values()) < 1000
