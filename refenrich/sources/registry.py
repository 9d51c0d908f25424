"""Topic records in Avro whose writer schema is named by an id in each record.

A value is a zero byte, the schema's id in four bytes (big-endian) and one
record in Avro binary.  The schemas are a table, joined to the records by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _record_reader(fields: list[str]):
    """A function from (value, writer schema) to ``fields`` of the record, null
    where the schema lacks one; None if the value does not fit the schema."""
    parsed: dict = {}

    def whole(data: bytes, at: int) -> tuple:
        value = shift = 0
        while shift < 70:
            byte = data[at]
            value, at, shift = value | (byte & 127) << shift, at + 1, shift + 7
            if byte < 128 and value < 1 << 64:
                return (value >> 1) ^ -(value & 1), at
        raise ValueError("number too long")

    def read(kind, data: bytes, at: int) -> tuple:
        from decimal import Decimal
        from struct import unpack_from

        if isinstance(kind, list):
            branch, at = whole(data, at)
            if branch < 0:
                raise ValueError("no such branch")
            return read(kind[branch], data, at)
        detail = kind if isinstance(kind, dict) else {"type": kind}
        name = detail["type"]
        if name == "record":
            record = {}
            for field in detail["fields"]:
                record[field["name"]], at = read(field["type"], data, at)
            return record, at
        if name == "null":
            return None, at
        if name in ("int", "long"):
            return whole(data, at)
        if name == "boolean":
            return data[at] == 1, at + 1
        if name == "double":
            return unpack_from("<d", data, at)[0], at + 8
        if name not in ("string", "bytes"):
            raise ValueError(f"no reader for {name}")
        size, at = whole(data, at)
        raw = data[at:at + size]
        if size < 0 or len(raw) < size:
            raise ValueError("value ends early")
        if name == "string":
            return raw.decode("utf-8"), at + size
        if detail.get("logicalType") != "decimal":
            return raw, at + size
        unscaled = int.from_bytes(raw, "big", signed=True)
        if abs(unscaled) >= 10 ** detail["precision"]:
            raise ValueError("decimal too large")
        return Decimal(unscaled).scaleb(-detail.get("scale", 0)), at + size

    def record(value: bytes | None, schema: str | None) -> tuple | None:
        import struct

        if value is None or schema is None:
            return None
        if schema not in parsed:
            import json
            parsed[schema] = json.loads(schema)
        try:
            found, end = read(parsed[schema], bytes(value), 5)
        except (ValueError, IndexError, struct.error):
            return None
        return tuple(found.get(name) for name in fields) if end == len(value) else None

    return record


def decode_registered(records: DataFrame, schemas: DataFrame, target: StructType) -> DataFrame:
    """``records`` with schema_id, subject, version, status and ``record``.

    ``schemas`` has schema_id, subject, version and schema (JSON text), one row
    an id.  ``record`` holds the fields of ``target`` by name.  The status is
    ok, tombstone (null value), unframed, unknown_schema or undecodable.
    """
    framed = (F.octet_length("value") >= 5) & (F.hex(F.substring("value", 1, 1)) == "00")
    schema_id = F.conv(F.hex(F.substring("value", 2, 4)), 16, 10).cast("long")
    read = F.udf(_record_reader(target.names), target, useArrow=True)
    decoded = (records.withColumn("schema_id", F.when(framed, schema_id))
               .join(schemas.select("schema_id", "subject", "version", "schema"), "schema_id", "left")
               .withColumn("record", read("value", "schema")))
    status = (F.when(F.col("value").isNull(), "tombstone").when(F.col("schema_id").isNull(), "unframed")
              .when(F.col("schema").isNull(), "unknown_schema")
              .when(F.col("record").isNull(), "undecodable").otherwise("ok"))
    return decoded.withColumn("status", status).drop("schema")
