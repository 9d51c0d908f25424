"""A user-defined aggregate equals Spark's own, however its rows are spread."""

from pyspark.sql import functions as F

import oracle
from refenrich.operators.folds import Fold, fold_groups


def test_fold_equals_built_in_aggregates_and_shuffles_states_only(spark):
    rows = spark.range(5000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 != 1, (F.col("id") % 40).cast("string")).alias("k"),
        F.when(F.col("id") % 11 != 0, F.col("id")).alias("n"))
    rules = Fold(state="struct<rows:bigint,total:bigint>", start=F.struct(F.lit(0).alias("rows"), F.lit(0).alias("total")),
                 add=lambda s, r: F.struct((s["rows"] + 1).alias("rows"), (s["total"] + F.coalesce(r["n"], F.lit(0))).alias("total")),
                 merge=lambda a, b: F.struct((a["rows"] + b["rows"]).alias("rows"), (a["total"] + b["total"]).alias("total")),
                 finish=lambda s: s)
    got = fold_groups(rows, "k", rules)
    want = rows.groupBy("k").agg(F.count("*"), F.sum("n"))
    assert not oracle.diff(oracle.spark_rows(got.select("k", "result.*")), oracle.spark_rows(want))
    below = oracle.plan_text(got).split("Exchange")[1]
    assert oracle.plan_text(got).count("Exchange") == 1 and "aggregate(rows" in below
    assert fold_groups(rows.limit(0), "k", rules).count() == 0
