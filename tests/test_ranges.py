import random

from pyspark.sql import functions as F

from refenrich.operators.ranges import bound_counts, ranked_keys, ranked_with_bounds


def test_ranks_and_bound_counts_match_brute_force(spark):
    rnd = random.Random(11)
    keys = sorted({"".join(rnd.choice("abcAB19é") for _ in range(rnd.randint(1, 4)))
                   for _ in range(200)})
    bounds = [(i, "".join(rnd.choice("abcAB19é") for _ in range(rnd.randint(0, 4))),
               rnd.random() < 0.5) for i in range(100)]
    bounds += [(1000, keys[3], False), (1001, keys[3], True)]
    kdf = spark.createDataFrame([(k,) for k in keys], "isin string")
    bdf = spark.createDataFrame(bounds, "bound_id bigint, bound string, inclusive boolean")
    ranked = ranked_with_bounds(kdf, "isin", bdf, bound_id="bound_id", bound="bound",
                                inclusive="inclusive", slice_chars=2)
    code_order = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert [r.key for r in ranked_keys(ranked).orderBy("rank").collect()] == code_order
    counts = {r.bound_id: r.before for r in bound_counts(ranked).collect()}
    for bid, b, inc in bounds:
        bb = b.encode("utf-8")
        want = sum(1 for k in keys if (k.encode("utf-8") <= bb if inc else k.encode("utf-8") < bb))
        assert counts[bid] == want
