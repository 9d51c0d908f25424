"""A content-addressed web archive: each payload stored once, headers apart."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.llm.scratch import Scratch

# Names the kind of revisit whose payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED_AT = "2026-03-02T00:00:00Z"
_END = "\r\n"


def _header(name: str, value: Column) -> Column:
    """One header line, nothing if the value is null; line breaks become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(_END)),
                      F.lit(""))


def _payload_table(path: str) -> str:
    """Name in the session's catalog of the payloads of the archive at ``path``."""
    return f"payloads_{hashlib.sha256(path.encode()).hexdigest()[:32]}"


def write_archive(pages: DataFrame, path: str, smallest_revisit: int = 100) -> None:
    """Write pages (columns page_id, url, html) as WARC records below ``path``.

    ``payloads`` holds each distinct payload once, keyed by its SHA-256
    digest and bucketed by it; ``records`` holds each record's exact header bytes.  Of equal payloads of at
    least ``smallest_revisit`` bytes, the page with the smallest page_id is a
    response and the others are revisits that refer to it; smaller payloads
    are all responses.  A null html is an empty payload.  Rows that repeat the
    smallest page_id are all responses, as are rows without page_id.

    The payloads are also registered as a table in the session's catalog, which
    outlives the session where the catalog is a lasting one.
    """
    hashed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                          F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload")
                          ).withColumn("digest", F.sha2("payload", 256))
    # Copies meet on the map side first, so a payload of very many pages moves
    # once per task.
    buckets = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (hashed.groupBy("digest").agg(F.first("payload").alias("payload")).write.bucketBy(buckets, "digest")
     .option("path", f"{path}/payloads").saveAsTable(_payload_table(path)))
    firsts = hashed.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = (F.col("bytes") >= smallest_revisit) & (F.col("page_id") > F.col("first_id"))
    kind = F.when(revisit, "revisit").otherwise("response")
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    head = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.coalesce(name(F.col("page_id")), F.lit("<urn:page:unnamed>"))),
        _header("WARC-Date", F.lit(CAPTURED_AT)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, name(F.col("first_id")))),
        _header("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        _header("Content-Type", F.lit("text/html; charset=utf-8")),
        _header("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
        F.lit(_END))
    (hashed.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes"))
     .join(firsts, "digest").select("digest", F.encode(head, "UTF-8").alias("headers"))
     .write.parquet(f"{path}/records"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Stored payloads by digest.  Where the catalog knows the archive, joins on
    the digest need not shuffle them."""
    table = _payload_table(path)
    return spark.table(table) if spark.catalog.tableExists(table) else spark.read.parquet(f"{path}/payloads")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records with their headers parsed: page_id, record_type, refers_to, url, digest."""
    text = F.decode("headers", "UTF-8")
    value = lambda name, form: F.nullif(
        F.regexp_extract(text, rf"(?dm)^{name}: {form}\r$", 1), F.lit(""))
    return spark.read.parquet(f"{path}/records").select(
        value("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
        value("WARC-Type", "(.*)").alias("record_type"),
        value("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        value("WARC-Target-URI", "(.*)").alias("url"),
        value("WARC-Payload-Digest", "sha256:(.*)").alias("digest"), "headers")


def warc_records(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records as WARC bytes: the columns of ``read_records`` and
    record.  A revisit has its headers alone, so only responses are joined to
    payloads.  A payload that lacks the digest it is filed under is an error."""
    end = F.encode(F.lit(_END * 2), "UTF-8")
    records = read_records(spark, path)
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
    responses = records.where("record_type = 'response'").join(read_payloads(spark, path), "digest")
    return (responses.select(*records.columns, F.concat("headers", intact, end).alias("record"))
            .union(records.where("record_type = 'revisit'").withColumn("record", F.concat("headers", end))))


def payload_digests(spark: SparkSession, path: str) -> DataFrame:
    """Size and SHA-256 digest of each page's payload, read from the records;
    a revisit has those of the response it refers to."""
    start = F.octet_length("headers") + 1
    body = F.substring("record", start, F.octet_length("record") - start - 2 * len(_END) + 1)
    read = Scratch(spark, "web-archive").keep(
        warc_records(spark, path).select("page_id", "record_type", "refers_to", "digest", body.alias("body"))
        .select("page_id", "record_type", "refers_to", "digest", F.octet_length("body").cast("long").alias("payload_bytes"),
                F.sha2("body", 256).alias("payload_digest")))
    responses, revisits = read.where("record_type = 'response'"), read.where("record_type = 'revisit'")
    # Pages that share an id are told apart by the digest that a revisit names.
    origins = (responses.groupBy(F.col("page_id").alias("refers_to"), "digest")
               .agg(F.first("payload_bytes").alias("payload_bytes"), F.first("payload_digest").alias("payload_digest")))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return responses.select(*columns).union(
        revisits.drop("payload_bytes", "payload_digest").join(origins, ["refers_to", "digest"]).select(*columns))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, rebuild the records and report
    each page's payload, with a revisit's taken from the page it refers to."""
    path = Scratch(spark, "web-archive").path("archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return payload_digests(spark, path)
