"""Point-in-time (as-of) and time-window joins.

Both joins are equi-joins on the key plus a time bucket, with the exact time
condition applied on top.  Bucketing keeps a hot key's rows spread over many
join partitions and bounds the comparisons per bucket, so no key ever pairs
all of its facts with all of its versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000
DAY_MICROS = 86_400_000_000


def asof_join(facts: DataFrame, versions: DataFrame, *, fact_key: Column,
              fact_time: Column, version_key: Column, version_start: Column,
              version_order: Column, payload: Column, bucket_width: int,
              out: str = "version") -> DataFrame:
    """Attach to every fact the version in force at its time (left join).

    The version for a fact is the one with the greatest (start, order) among
    versions of the same key whose start is at or before the fact's time.
    Times are comparable BIGINTs (epoch milliseconds or microseconds), and
    ``bucket_width`` is in the same unit.  The chosen version's ``payload``
    is added as column ``out``; it is null when no version applies.
    Every fact row is kept exactly once.

    Plan: time is cut into buckets, such as days.  A version is in force from
    its start to the next one in its bucket, or to the bucket's end.  What is
    in force when a bucket begins is carried over from earlier ones, for those
    (key, bucket) pairs only that hold facts.  Facts then join on key and
    bucket and find one version at most, so no key is sorted or joined as a whole.
    """
    v = versions.select(version_key.alias("_k"), version_start.cast("bigint").alias("_s"),
                        version_order.alias("_o"), F.struct(payload.alias("p")).alias("_p"))
    v = v.where(F.col("_k").isNotNull() & F.col("_s").isNotNull()).withColumn("_b", F.floor(F.col("_s") / bucket_width))
    f = facts.withColumn("_fk", fact_key).withColumn("_ft", fact_time.cast("bigint"))
    f = f.withColumn("_fb", F.floor(F.col("_ft") / bucket_width))

    started = v.select("_k", "_b", "_s", F.lead("_s").over(
        Window.partitionBy("_k", "_b").orderBy("_s", "_o")).alias("_e"), "_p")
    ends = v.groupBy("_k", "_b").agg(F.min("_s").alias("_e"), F.max_by("_p", F.struct("_s", "_o")).alias("_p"))
    asked = (f.where(F.col("_fk").isNotNull() & F.col("_fb").isNotNull())
             .groupBy(F.col("_fk").alias("_k"), F.col("_fb").alias("_b")).agg(F.lit(True).alias("_asked")))
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ends.join(asked, ["_k", "_b"], "full")
               .select("_k", "_b", "_e", F.last("_p", ignorenulls=True).over(earlier).alias("_p"), "_asked")
               .where(F.col("_asked") & F.col("_p").isNotNull())
               .select("_k", "_b", F.lit(None).cast("bigint").alias("_s"), "_e", "_p"))
    in_force = started.unionByName(carried)
    condition = ((F.col("_fk") == F.col("_k")) & (F.col("_fb") == F.col("_b"))
                 & (F.col("_s").isNull() | (F.col("_s") <= F.col("_ft")))
                 & (F.col("_e").isNull() | (F.col("_ft") < F.col("_e"))))
    return (f.join(in_force, condition, "left").withColumn(out, F.col("_p.p"))
            .drop("_fk", "_ft", "_fb", "_k", "_b", "_s", "_e", "_p"))


def interval_buckets(t: Column, before: int, after: int, width: int) -> Column:
    """Buckets of left times l that can pair with right time ``t``.

    A pair needs l - before <= t <= l + after, i.e. l in [t - after, t + before].
    """
    return F.sequence(F.floor((t - after) / width), F.floor((t + before) / width))


def interval_join(left: DataFrame, right: DataFrame, *, left_key: str, right_key: str,
                  left_time: str, right_time: str, before_s: int, after_s: int,
                  bucket_s: int | None = None, how: str = "inner") -> DataFrame:
    """Every (left, right) pair with equal keys and right time within the window.
    With ``how`` "left", also every left row without a pair; a stream emits it
    once its watermarks rule a partner out.

    The right time must lie in [left time - before_s, left time + after_s],
    both bounds inclusive.  Right rows are copied into the few time buckets
    their window spans; left rows fall into one bucket; the join is on
    (key, bucket) plus the exact condition, so each pair appears once.  Works
    on batch and on streaming DataFrames (with watermarks on both times).
    """
    width = bucket_s or max(before_s, after_s, 1)
    lt = F.unix_seconds(F.col(left_time))
    rt = F.unix_seconds(F.col(right_time))
    lb = left.withColumn("_lb", F.floor(lt / width))
    # Seconds are truncated for bucketing; widen by one second so a fraction
    # of a second never pushes a pair into a bucket that was not produced.
    rb = right.withColumn("_rb", F.explode(interval_buckets(rt, before_s + 1, after_s + 1, width)))
    cond = ((F.col(left_key) == F.col(right_key)) & (F.col("_lb") == F.col("_rb"))
            & (F.col(right_time) >= F.col(left_time) - F.expr(f"INTERVAL {before_s} SECONDS"))
            & (F.col(right_time) <= F.col(left_time) + F.expr(f"INTERVAL {after_s} SECONDS")))
    return lb.join(rb, cond, how).drop("_lb", "_rb")
