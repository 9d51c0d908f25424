import random

from pyspark.sql import functions as F

from refenrich.operators.skew import hot_keys, salted_repartition, salted_table


def test_hot_keys_found_and_salted_join_is_exact(spark):
    rnd = random.Random(4)
    facts = [("HOT" if rnd.random() < 0.35 else f"k{rnd.randint(0, 200)}", i) for i in range(20000)]
    fdf = spark.createDataFrame(facts, "key string, id int")
    hot = hot_keys(fdf, "key", partitions=20, sample_fraction=0.2)
    assert set(hot) == {"HOT"} and 6 <= hot["HOT"] <= 9  # a third of the rows fills 7 of 20 partitions
    assert hot_keys(fdf, "key", partitions=2, sample_fraction=0.2) == {}
    assert hot_keys(fdf.limit(100), "key", partitions=20, sample_fraction=0.2) == {}
    table = spark.createDataFrame([(f"k{i}", i) for i in range(150)] + [("HOT", -1)],
                                  "tk string, v int")
    salted = salted_repartition(fdf, "key", hot, spread=["id"], partitions=8)
    # The hot key is spread over several partitions.
    parts = (salted.where("key = 'HOT'").select(F.spark_partition_id().alias("p"))
             .distinct().count())
    assert parts > 1
    st = salted_table(table, "tk", hot).withColumnRenamed("_salt", "_ts")
    joined = salted.join(st, (F.col("key") == F.col("tk")) & (F.col("_salt") == F.col("_ts")))
    got = sorted((r.id, r.v) for r in joined.collect())
    lookup = {f"k{i}": i for i in range(150)} | {"HOT": -1}
    want = sorted((i, lookup[k]) for k, i in facts if k in lookup)
    assert got == want
