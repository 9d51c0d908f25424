"""Running values within groups, without one task per group.

A window over a whole group sorts it in one task, and a group may hold a third
of all rows.  ``group_scan`` windows over parts of a group instead, such as its
days, and adds what earlier and later parts contribute from a small table with
one row for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_scan(df: DataFrame, group: str, part: Column, order: list[Column], *, lead: str | None = None,
               max_before: str | None = None, position: str | None = None) -> DataFrame:
    """Rows of ``df`` with a non-null ``group``, plus per-group running columns.

    ``order`` must totally order each group, and ``part`` must never fall along
    it, so that parts are stretches of the group.  Adds, as requested:

    * ``<lead>_next``: the value of ``lead``, by which ``order`` starts, on the
      next row of the group (null on its last row);
    * ``<max_before>_max_before``: the greatest non-null value of column
      ``max_before`` over the earlier rows of the group (null on the first);
    * ``position``: the row's 0-based position within its group.
    """
    rows = df.where(F.col(group).isNotNull()).withColumn("_part", part)
    within = Window.partitionBy(group, "_part").orderBy(*order)
    parts = Window.partitionBy("_group").orderBy("_of")
    earlier = Window.unboundedPreceding, -1
    totals, carried, local = [F.count("*").alias("_rows")], [], {}
    if position:
        carried.append(F.coalesce(F.sum("_rows").over(parts.rowsBetween(*earlier)), F.lit(0)).alias("_skipped"))
        local[position] = F.row_number().over(within) - 1
    if lead:
        totals.append(F.min(lead).alias("_least"))
        carried.append(F.lead("_least").over(parts).alias("_following"))
        local[f"{lead}_next"] = F.lead(lead).over(within)
    if max_before:
        totals.append(F.max(max_before).alias("_greatest"))
        carried.append(F.max("_greatest").over(parts.rowsBetween(*earlier)).alias("_highest"))
        local[f"{max_before}_max_before"] = F.max(max_before).over(within.rowsBetween(*earlier))
    sums = (rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(*totals)
            .select("_group", "_of", *carried))
    joined = rows.withColumns(local).join(
        sums, (F.col(group) == F.col("_group")) & F.col("_part").eqNullSafe(F.col("_of")))
    if position:
        joined = joined.withColumn(position, F.col(position) + F.col("_skipped"))
    if lead:
        joined = joined.withColumn(f"{lead}_next", F.coalesce(f"{lead}_next", "_following"))
    if max_before:
        joined = joined.withColumn(f"{max_before}_max_before", F.greatest(f"{max_before}_max_before", "_highest"))
    return joined.drop("_part", "_group", "_of", "_skipped", "_following", "_highest")
