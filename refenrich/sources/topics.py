"""Topic records: the key/value envelope, redeliveries and JSON decoding.

Values are decoded strictly against a declared record schema.  Spark's JSON
reader is lenient (it reads the text "1,23" as the decimal 123 and a
quoted number as a number), so values are parsed into VARIANT and every
field's JSON type is checked before it is cast: text fields must hold JSON
strings, BIGINT fields JSON integers, DECIMAL fields JSON numbers that fit.
All of it runs as built-in expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructType

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def utf8_text(c: Column | str) -> Column:
    """UTF-8 text of a BINARY column; null when null or not valid UTF-8."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_validate_utf8(c.cast("string"))


def drop_redeliveries(records: DataFrame, by: tuple[str, ...] = ("topic", "partition", "offset")
                      ) -> DataFrame:
    """Keep one copy of each record identified by its log position.

    Copies at one position are identical, so any copy will do; the
    aggregation is partial on the map side, so repeated copies are removed
    before the shuffle.
    """
    return records.dropDuplicates(list(by))


def _field_ok(kind: Column, value: Column, absent: Column, dt) -> Column:
    """Whether a field of the declared type ``dt`` decoded correctly."""
    if isinstance(dt, StringType):
        good = kind == "STRING"
    elif isinstance(dt, LongType):
        good = kind.isin(*INTEGER_TYPES)
    elif isinstance(dt, DecimalType):
        good = kind.isin(*INTEGER_TYPES) | kind.startswith("DECIMAL") | (kind == "DOUBLE")
    else:
        raise TypeError(f"unsupported field type {dt}")
    return absent | (good & value.isNotNull())


def decode_topic(records: DataFrame, schema: StructType, out: str = "decoded",
                 value: str = "value") -> DataFrame:
    """Add column ``out`` = struct<status, reason, record> decoding ``value``.

    status is 'tombstone' for a null value, 'rejected' when the bytes are not
    UTF-8, not one JSON object, or a present non-null field does not have the
    declared type; 'ok' otherwise.  Missing fields and JSON nulls decode as
    null; unknown fields are ignored.  record is null unless status is 'ok'.

    The work is staged over several projections so the JSON text is parsed
    once per record and each field is extracted once, however many checks
    refer to it.
    """
    names = [f.name for f in schema.fields]
    staged = records.withColumn("_text", utf8_text(value))
    # The parser stops after the first value and ignores what follows, so the
    # text is parsed as the first element of an array with a known end.
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(',"#end"]')))
    staged = staged.withColumn("_framed", framed)
    staged = staged.withColumn("_v", F.when(
        F.try_variant_get("_framed", "$[1]", "string") == "#end",
        F.try_variant_get("_framed", "$[0]", "variant")))
    staged = staged.withColumns(
        {f"_x_{n}": F.try_variant_get(F.col("_v"), f"$.{n}", "variant") for n in names}
        | {"_kind": F.schema_of_variant("_v")})
    staged = staged.withColumns(
        {f"_k_{f.name}": F.schema_of_variant(f"_x_{f.name}") for f in schema.fields}
        | {f"_y_{f.name}": F.try_variant_get(F.col(f"_x_{f.name}"), "$", f.dataType.simpleString())
           for f in schema.fields}
        | {f"_a_{n}": F.col(f"_x_{n}").isNull() | F.is_variant_null(f"_x_{n}") for n in names})
    oks = {f.name: _field_ok(F.col(f"_k_{f.name}"), F.col(f"_y_{f.name}"), F.col(f"_a_{f.name}"),
                             f.dataType) for f in schema.fields}
    bad_field = F.coalesce(*[F.when(~ok, F.lit(n)) for n, ok in oks.items()])
    is_object = F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False))
    raw = F.col(value)
    reason = (F.when(raw.isNull(), F.lit(None))
              .when(F.col("_text").isNull(), F.lit("not_utf8"))
              .when(F.col("_v").isNull(), F.lit("not_json"))
              .when(~is_object, F.lit("not_json_object"))
              .when(F.col("_bad").isNotNull(), F.concat(F.lit("bad_field:"), F.col("_bad"))))
    staged = staged.withColumn("_bad", bad_field).withColumn("_reason", reason)
    status = (F.when(raw.isNull(), F.lit("tombstone"))
              .when(F.col("_reason").isNotNull(), F.lit("rejected")).otherwise(F.lit("ok")))
    record = F.struct(*[F.when(~F.col(f"_a_{n}"), F.col(f"_y_{n}")).alias(n) for n in names])
    staged = staged.withColumn("_status", status)
    decoded = F.struct(F.col("_status").alias("status"), F.col("_reason").alias("reason"),
                       F.when(F.col("_status") == "ok", record).alias("record"))
    temps = ["_text", "_framed", "_v", "_kind", "_bad", "_reason", "_status"] + [
        f"_{p}_{n}" for n in names for p in ("x", "k", "y", "a")]
    return staged.withColumn(out, decoded).drop(*temps)
