"""Routing records to named outputs.

Routes are a column computed once; writers partition the output by it, so a
single pass over the input fills every output and each record lands in
exactly one of them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_match_route(*branches: tuple[Column, str], default: str | None = None) -> Column:
    """Name of the first branch whose predicate holds, else ``default``.

    A record matching no branch and with no default gets a null route and
    belongs to no output.
    """
    expr = None
    for predicate, name in branches:
        expr = (F.when(predicate, F.lit(name)) if expr is None
                else expr.when(predicate, F.lit(name)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


class Output(NamedTuple):
    """A named output: which records go there, and with which columns (all by default)."""

    name: str
    condition: Column
    columns: list | None = None


def write_first_matches(rows: DataFrame, path: str, outputs: list[Output]) -> None:
    """Write each record to the first output whose condition holds, as a table of
    its own at ``path``/<name>; records that meet no condition are dropped.

    A condition on null does not hold.  The records are computed once for all
    outputs, and outputs without records are empty tables.
    """
    route = first_match_route(*[(o.condition, o.name) for o in outputs])
    routed = rows.withColumn("_output", route).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for o in outputs:
            (routed.where(F.col("_output") == o.name).select(o.columns or rows.columns)
             .write.mode("overwrite").parquet(f"{path}/{o.name}"))
    finally:
        routed.unpersist()


def found_route(found: Column | str, hit: str = "found", miss: str = "parked") -> Column:
    found = F.col(found) if isinstance(found, str) else found
    return F.when(found, F.lit(hit)).otherwise(F.lit(miss))


def write_routes(df: DataFrame, path: str, route: str = "route", fmt: str = "parquet") -> None:
    """Write every route of ``df`` under ``path/<route>=<name>`` in one job.

    The whole output is replaced, routes that are now empty included, so a run
    over changed inputs leaves no record of an earlier one.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(route).format(fmt).save(path))


def read_routes(spark, path: str, schema, route: str = "route") -> DataFrame:
    """Read back a routed output with its schema (route column included)."""
    return spark.read.schema(schema).parquet(path)


def read_route(spark, path: str, name: str, schema, route: str = "route") -> DataFrame:
    """Read back one route of a routed output, without the route column.

    The route filter prunes to that route's folder; a route with no records
    reads as empty.
    """
    return read_routes(spark, path, schema, route).where(F.col(route) == name).drop(route)
