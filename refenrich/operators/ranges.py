"""Ordered key ranges: ranks of keys and counts of keys below bounds.

Range lookups (every key between two bounds, the first n keys at or above a
bound, ...) are answered through ranks in the sorted key set instead of a
non-equi join: a bound's count of smaller keys gives the rank where its range
starts, and the requested ranks are then equi-joined to the ranked keys.  The
work is output-sensitive and needs no nested-loop or cross join.

Keys are ranked within slices that share their first characters, to which the
number of keys in earlier slices is added, so no task sorts all keys.  Strings
order by code point (Spark's binary UTF-8 order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sort tags placing a bound before keys equal to it (counts keys < bound) or
# after them (counts keys <= bound).
BEFORE_EQUAL, KEY, AFTER_EQUAL = -1, 0, 1


def ranked_with_bounds(keys: DataFrame, key: str, bounds: DataFrame, *,
                       bound_id: str, bound: str, inclusive: str | None = None,
                       slice_chars: int = 5) -> DataFrame:
    """Keys with their 0-based rank and bounds with their count of keys below.

    ``keys`` must hold distinct non-null ``key`` values.  Each ``bounds`` row
    (id ``bound_id``, text ``bound``) gets the number of keys strictly below
    it, or at or below it when the boolean column ``inclusive`` is true.
    Slices share ``slice_chars`` characters.
    Result columns: v, tag (0 for keys), bound_id, before (a key's rank or a
    bound's count).
    """
    tag = (F.when(F.col(inclusive), F.lit(AFTER_EQUAL)).otherwise(F.lit(BEFORE_EQUAL))
           if inclusive else F.lit(BEFORE_EQUAL))
    # Written once for its several uses.
    union = (keys.select(F.col(key).alias("v"), F.lit(KEY).alias("tag"),
                         F.lit(None).cast("bigint").alias("bound_id"))
             .unionByName(bounds.where(F.col(bound).isNotNull()).select(
                 F.col(bound).alias("v"), tag.cast("int").alias("tag"),
                 F.col(bound_id).cast("bigint").alias("bound_id")))
             .withColumn("slice", F.substring("v", 1, slice_chars)).checkpoint())
    earlier = Window.unboundedPreceding, -1
    is_key = (F.col("tag") == KEY).cast("bigint")
    # One row for each slice.
    skipped = (union.groupBy("slice").agg(F.sum(is_key).alias("k"))
               .select("slice", F.coalesce(F.sum("k").over(Window.orderBy("slice").rowsBetween(*earlier)), F.lit(0))
                       .alias("skipped")))
    within = Window.partitionBy("slice").orderBy("v", "tag").rowsBetween(*earlier)
    return (union.withColumn("within", F.coalesce(F.sum(is_key).over(within), F.lit(0))).join(skipped, "slice")
            .select("v", "tag", "bound_id", (F.col("within") + F.col("skipped")).alias("before")))


def ranked_keys(ranked: DataFrame) -> DataFrame:
    """(rank, key) rows of :func:`ranked_with_bounds`."""
    return ranked.where(F.col("tag") == KEY).select(F.col("before").alias("rank"),
                                                    F.col("v").alias("key"))


def bound_counts(ranked: DataFrame) -> DataFrame:
    """(bound_id, before) rows of :func:`ranked_with_bounds`."""
    return ranked.where(F.col("tag") != KEY).select("bound_id", "before")
