"""A content-addressed web archive of WARC records.

An archive folder holds two tables. ``payloads`` stores the bytes of every
distinct payload once, under their SHA-256. ``headers`` keeps the exact head of
each record (the WARC header and the HTTP head of its block) with the address of
its payload. Joining the two gives back the original records; payloads are
checked against their address whenever they are read.

Of the records with the same payload one is a ``response``; the others are
``revisit`` records that refer to it and carry no payload of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
HTTP_HEAD = LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column, as WARC digests are written."""
    digits = F.sha1(payload)
    # 5 hexadecimal digits are 20 bits, hence 4 digits of base 32
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, record: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), record, F.lit(">"))


def _head(kind: Column, captured: str) -> Column:
    """WARC header, empty line and HTTP head of a record."""
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisits = kind == "revisit"
    length = F.lit(len(HTTP_HEAD)) + F.when(revisits, 0).otherwise(F.col("payload_bytes"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"), F.col("record"))),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisits, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first.page_id"), F.col("first.record")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *lines), F.lit(LINE + LINE + HTTP_HEAD))


def write_archive(pages: DataFrame, folder: str, revisit_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Archive each row of ``pages`` (``page_id``, ``url``, ``html``) as one record in a new folder.

    The payload is ``html`` in UTF-8 (null: empty). Among records with equal payloads
    of at least ``revisit_bytes`` bytes, the one with the largest page id is the
    response (a null id is the smallest; of repeated ids the last row counts);
    smaller payloads are always responses. A null URL leaves out its header line.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    bodies = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    bodies.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{folder}/payloads")
    bodies.select(
        "page_id",
        "url",
        "address",
        F.monotonically_increasing_id().alias("record"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    ).write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")
    # nulls sort first in a struct's maximum
    first = captures.groupBy("address").agg(F.max(F.struct("page_id", "record")).alias("first"))
    kind = F.when((F.col("record") == F.col("first.record")) | (F.col("payload_bytes") < revisit_bytes), "response")
    captures.join(first, "address").withColumn("kind", F.coalesce(kind, F.lit("revisit"))).select(
        _head(F.col("kind"), captured).alias("head"), "address"
    ).write.parquet(f"{folder}/headers")


def _header(name: str) -> Column:
    """The value of a WARC header line, or null."""
    value = F.regexp_extract("head", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads, each checked against its address."""
    wrong = F.raise_error(F.concat(F.lit("payload doesn't match its address "), F.col("address")))
    checked = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(wrong.cast("binary"))
    return spark.read.parquet(f"{folder}/payloads").select("address", checked.alias("payload"))


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived record. Sizes and digests are taken from the rebuilt records.

    A revisit has the payload of the response that it refers to. Payloads are counted and
    digested once, however many records share them.
    """
    payload = F.expr("substring(record, octet_length(head) + 1)")
    facts = read_records(spark, folder).where("record_type = 'response'").select(
        "address", F.length(payload).cast("bigint").alias("payload_bytes"), base32_sha1(payload).alias("stored")
    ).dropDuplicates(["address"])
    page = lambda name: F.regexp_extract(_header(name), r"^<urn:page:([^:]*):", 1)
    number = lambda name: F.when(page(name) != "", page(name)).cast("bigint")
    agreed = F.concat(F.lit("sha1:"), F.col("stored")) == _header("WARC-Payload-Digest")
    wrong = F.raise_error(F.lit("a record's payload digest doesn't match its payload"))
    return spark.read.parquet(f"{folder}/headers").join(facts, "address").select(
        number("WARC-Record-ID").alias("page_id"),
        "payload_bytes",
        F.when(agreed, F.col("stored")).otherwise(wrong.cast("string")).alias("payload_digest"),
        _header("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        _header("WARC-Target-URI").alias("url"),
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The original records as bytes: a response with its payload, a revisit without. Also their ``head`` and ``address``."""
    heads = spark.read.parquet(f"{folder}/headers").withColumn("record_type", _header("WARC-Type"))
    responses = heads.where("record_type = 'response'").join(_payloads(spark, folder), "address")
    whole = F.concat(F.col("head").cast("binary"), F.col("payload")).alias("record")
    revisits = heads.where("record_type = 'revisit'").withColumn("record", F.col("head").cast("binary"))
    return responses.select("address", "head", "record_type", whole).unionByName(revisits)


def export_warc(spark: SparkSession, folder: str, target: str, compression: str = "gzip") -> None:
    """Write the archive's records as WARC files, one per task, that other tools can read."""
    # a WARC record ends with two line ends, which here separate the rows
    records = read_records(spark, folder).select(F.col("record").cast("string").alias("value"))
    records.write.option("lineSep", LINE + LINE).option("compression", compression).text(target)
