"""A content-addressed WARC archive: payload bytes once, record headers apart.

``write_archive`` turns every page into a WARC record and stores its header, byte for
byte, in one table, and each distinct payload in another under its SHA-256 digest.
``read_records`` joins the two into the original records and fails on a payload that
doesn't match its digest. Of pages with one payload, the one with the largest id is a
response and the others are revisits of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.shared import read_table
from runtally.session import new_work_dir

CRLF = "\r\n"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The 32 upper-case base32 characters of a SHA-1 digest, as WARC headers give it.

    Each 10 hex digits are 40 bits, which are 8 characters.
    """
    digest = F.sha1(payload)
    return F.concat(*[F.translate(F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0"),
                                  "0123456789ABCDEFGHIJKLMNOPQRSTUV", ALPHABET) for i in range(4)])


def _urn(page_id: Column) -> Column:
    """A record id that follows from the page's id."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``path``/records and ``path``/payloads from ``page_id``, ``url`` and ``html`` (null: empty).

    Repeated rows of the largest id are responses alike. Line ends within a URL are
    percent-encoded. A page without a URL has no target header.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digest = F.sha2(payload, 256).alias("digest")
    pages.select(digest, payload.alias("payload")).dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    named = pages.select("page_id", "url", digest, base32_sha1(payload).alias("sha1"),
                         F.octet_length(payload).alias("length"))
    first = named.groupBy("digest").agg(F.max("page_id").alias("first"))
    known = named.join(first, "digest")
    is_first = F.col("page_id").eqNullSafe(F.col("first"))
    target = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(is_first, "response").otherwise("revisit")),
             F.concat(F.lit("WARC-Record-ID: "), _urn(F.col("page_id"))), F.lit(f"WARC-Date: {date}"),
             F.concat(F.lit("WARC-Target-URI: "), target),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
             F.when(~is_first, F.concat(F.lit("WARC-Refers-To: "), _urn(F.col("first")))),
             F.lit("Content-Type: text/html; charset=utf-8"),
             F.concat(F.lit("Content-Length: "), F.col("length").cast("string"))]
    header = F.encode(F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF)), "UTF-8")
    known.select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/records")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``header``, ``payload`` of every record; an error where bytes don't match their digest."""
    payloads = spark.read.parquet(f"{path}/payloads")
    right = F.sha2("payload", 256) == F.col("digest")
    checked = payloads.select("digest", F.when(right, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload doesn't match its digest "), "digest"))).alias("payload"))
    return spark.read.parquet(f"{path}/records").join(checked, "digest", "left").select("page_id", "header", "payload")


def field(name: str) -> Column:
    """A header's value, or null where the record has none."""
    text = F.decode("header", "UTF-8")
    return F.nullif(F.regexp_extract(text, rf"\r\n{name}: ([^\r\n]*)", 1), F.lit(""))


def archive_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages, read the archive back, and say what each record holds."""
    path = new_work_dir(spark, "archive")
    write_archive(read_table(spark, source, "pages"), path)
    refers = F.regexp_extract(F.coalesce(field("WARC-Refers-To"), F.lit("")), r"^<urn:page:(-?\d+)>$", 1)
    return read_records(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"), field("WARC-Type").alias("record_type"),
        F.nullif(refers, F.lit("")).cast("long").alias("refers_to"))
