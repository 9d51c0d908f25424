"""Avro files with a declared record schema.

Records are written and read through Spark's Avro file format, addressed by
its class name (the short name ``avro`` needs the module registered, which
not every deployment does).  The record schema is derived from a Spark
schema: every field nullable, decimals as ``bytes`` with the decimal logical
type, timestamps as ``timestamp-micros``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DataType, DecimalType, DoubleType, IntegerType,
    LongType, StringType, StructType, TimestampType,
)

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _avro_type(dt: DataType, name: str, namespace: str):
    if isinstance(dt, StringType):
        return "string"
    if isinstance(dt, LongType):
        return "long"
    if isinstance(dt, IntegerType):
        return "int"
    if isinstance(dt, BooleanType):
        return "boolean"
    if isinstance(dt, DoubleType):
        return "double"
    if isinstance(dt, BinaryType):
        return "bytes"
    if isinstance(dt, DecimalType):
        return {"type": "bytes", "logicalType": "decimal",
                "precision": dt.precision, "scale": dt.scale}
    if isinstance(dt, TimestampType):
        return {"type": "long", "logicalType": "timestamp-micros"}
    if isinstance(dt, ArrayType):
        return {"type": "array",
                "items": ["null", _avro_type(dt.elementType, name + "_item", namespace)]}
    if isinstance(dt, StructType):
        return record_schema(dt, name, namespace, as_dict=True)
    raise TypeError(f"no Avro mapping for {dt}")


def record_schema(schema: StructType, name: str, namespace: str = "refenrich",
                  as_dict: bool = False):
    """Avro record schema (JSON text) for a Spark schema, all fields nullable."""
    record = {
        "type": "record", "name": name, "namespace": namespace,
        "fields": [{"name": f.name, "type": ["null", _avro_type(f.dataType, f.name, namespace)],
                    "default": None} for f in schema.fields],
    }
    return record if as_dict else json.dumps(record)


def write_records(df: DataFrame, path: str, schema: StructType, name: str,
                  mode: str = "overwrite") -> None:
    """Write ``df`` (cast to ``schema``) as Avro records named ``name``."""
    (df.to(schema).write.mode(mode).format(AVRO_FORMAT)
     .option("avroSchema", record_schema(schema, name)).save(path))


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Avro records back with the declared schema."""
    return spark.read.format(AVRO_FORMAT).schema(schema).load(path)


def read_records_as(spark: SparkSession, path: str, target: StructType) -> DataFrame:
    """Read Avro files with the writer schema embedded in them, whatever it
    is, and copy every same-named field into ``target``: fields the files
    lack are null, extra fields are dropped."""
    from pyspark.sql import functions as F
    records = spark.read.format(AVRO_FORMAT).load(path)
    present = set(records.columns)
    return records.select(*[(F.col(f.name) if f.name in present else F.lit(None))
                            .cast(f.dataType).alias(f.name) for f in target.fields])
