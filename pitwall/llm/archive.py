"""A web archive that stores every distinct payload once.

The archive is two tables in one folder. ``payloads`` holds each distinct body
under its SHA-256 digest; ``records`` holds the exact header block of every WARC
record and the digest of its body. A join of both gives the original records.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Digits of Spark's base-32 numbers, and the alphabet of RFC 4648.
NUMBER_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32: forty bits, or eight digits, at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), NUMBER_DIGITS, BASE32)


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def _page_urn(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))


def _header() -> Column:
    """The header block; a line whose value is null is left out."""
    revisit = F.col("first_id") != F.col("page_id")
    return F.concat(F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _page_urn("page_id")),
        _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, _line("WARC-Refers-To", _page_urn("first_id"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        _line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("n_bytes").cast("string"))),
    ), F.lit(CRLF * 2))


def write_archive(df: DataFrame, folder: str, least_bytes: int = 0, page_id: str = "page_id",
                  url: str = "url", html: str = "html") -> None:
    """Archive every row of ``df`` as a WARC record under ``folder``.

    Of the records with equal payloads, the one with the largest id is the
    response and the others revisit it. Payloads under ``least_bytes`` bytes are
    stored once too, but all of their records are responses. A null body is an
    empty payload; a null address has no header line; a record with a null id is
    a response. Rows that repeat an id and its payload give equal records.

    Equal SHA-256 digests count as equal payloads only if length and SHA-1
    agree as well; otherwise the job fails.
    """
    pages = df.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"),
        F.coalesce(F.encode(F.col(html), "UTF-8"), F.lit(b"")).alias("payload"))
    pages = pages.select("*", F.sha2("payload", 256).alias("digest"),
                         F.octet_length("payload").cast("long").alias("n_bytes"))
    check = F.concat_ws(" ", base32_sha1(F.col("payload")), "n_bytes")
    same = F.col("least_check") == F.col("most_check")
    # Partial aggregation leaves one copy of a payload for each map task.
    stored = pages.groupBy("digest").agg(
        F.max("page_id").alias("first_id"), F.min(check).alias("least_check"),
        F.max(check).alias("most_check"), F.any_value("payload").alias("payload"))
    (stored.where(F.when(same, True).otherwise(F.raise_error(F.lit("two payloads share a digest"))))
           .select("digest", "first_id", F.substring_index("least_check", " ", 1).alias("sha1"),
                   "payload")
           .write.option("compression", "zstd").parquet(f"{folder}/payloads"))
    first = (df.sparkSession.read.parquet(f"{folder}/payloads")
               .select("digest", "first_id", "sha1"))
    (pages.select("page_id", "url", "digest", "n_bytes").join(first, "digest")
          .withColumn("first_id", F.when(F.col("n_bytes") >= least_bytes, F.col("first_id")))
          .select("page_id", _header().alias("header"), "digest")
          .write.parquet(f"{folder}/records"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with ``page_id``, its exact ``header`` and its full ``payload``."""
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload")
    return spark.read.parquet(f"{folder}/records").join(payloads, "digest").drop("digest")


def header_value(name: str, header: str = "header") -> Column:
    """A header's value in a record's header block; null where it is missing."""
    found = F.regexp_extract(F.col(header), rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(found != "", found)
