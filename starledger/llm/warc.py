"""Write web archives, and read them even where they are damaged.

The reader checks every record: its version line, its length, the blank lines
behind it and the digest of its payload, and for compressed archives also the
member's checksum.  Where a check fails it searches for the next version line or
compressed member that begins a valid record, goes on from there and reports the
bytes in between.  Revisit records stand for a payload that another record holds.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.workspace import Workspace

RECORDS_PER_FILE = 1_000
_BEGIN = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_ID = "urn:page:"
_FIELDS = ("path string, offset long, length long, record_type string, record_id string, refers_to string, "
           "target_uri string, payload_digest string, payload_bytes long, problem string")


class Record(NamedTuple):
    end: int
    headers: dict[str, str]
    payload: bytes


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a column as bare upper-case base 32: five hexadecimal digits make four characters."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str, url: str, payload: str, date: str,
                   least_bytes: int = 0) -> None:
    """Write one record for every row, each equal payload in full only once.

    Of rows with equal payloads of ``least_bytes`` or more, the one with the
    largest key is a response and the others revisit it.  A null payload is
    empty and a null URL is left out.  Line breaks in URLs become spaces.

    Payloads that occur more than once are listed first.  Spark broadcasts that
    list if it is small, so the pages are shuffled only where it is long.
    """
    rows = pages.select(F.col(key).alias("key"), F.regexp_replace(url, r"[\r\n]+", " ").alias("url"),
                        F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    repeated = (rows.groupBy(F.col("digest").alias("lead_digest")).agg(F.max("key").alias("lead"), F.count("*").alias("n"))
                .filter("n > 1").drop("n"))
    leads = Workspace(pages.sparkSession, "archives").save("repeated", repeated)
    rows = rows.join(leads, F.col("digest") == F.col("lead_digest"), "left")
    revisit = (F.octet_length("payload") >= least_bytes) & F.col("lead").isNotNull() & ~F.col("key").eqNullSafe(F.col("lead"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"),
                    F.when(revisit, "").otherwise(F.col("payload")))
    name = F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(">"))
    headers = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
               F.concat(F.lit("WARC-Record-ID: "), name), F.lit(f"WARC-Date: {date}"),
               F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
               F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
               F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{_ID}"), F.col("lead").cast("string"), F.lit(">"))),
               F.lit("Content-Type: application/http; msgtype=response"),
               F.concat(F.lit("Content-Length: "), F.octet_length(http).cast("string"))]
    record = F.concat(F.concat_ws("\r\n", *headers), F.lit("\r\n\r\n"), http)
    # The text writer puts the two line breaks that end a record behind each row.
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_record(data: bytes, start: int) -> Record | None:
    """The valid record that begins at ``start``, if there is one."""
    head = data.find(b"\r\n\r\n", start)
    if head < 0 or not re.match(rb"WARC/1\.[01]\r\n", data[start:start + 10]):
        return None
    headers = {}
    unfolded = re.sub(r"\r\n[ \t]+", " ", data[start:head].decode("utf-8", "replace"))
    for line in unfolded.split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name = name.strip().lower()
        if not colon or name in headers and name != "warc-concurrent-to":  # cut headers that run into the next record
            return None
        headers[name] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        return None
    begin = head + 4
    end = begin + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    block = data[begin:end]
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
    digest = headers.get("warc-payload-digest", "")
    if digest.startswith("sha1:") and headers.get("warc-type") != "revisit":
        found = hashlib.sha1(payload).digest()
        if digest[5:].upper() not in (base64.b32encode(found).decode(), found.hex().upper()):
            return None
    return Record(end + 4, headers, payload)


def _parse_member(data: bytes, start: int) -> Record | None:
    """The record in the compressed member that begins at ``start``, if both are whole."""
    member = zlib.decompressobj(31)
    try:
        record = parse_record(member.decompress(memoryview(data)[start:]), 0)
    except zlib.error:
        return None
    return record._replace(end=len(data) - len(member.unused_data)) if record and member.eof else None


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | None]]:
    """All valid records with their places, and the gaps between them (as None)."""
    at, good = 0, 0
    while at < len(data):
        record = (_parse_member if data.startswith(b"\x1f\x8b", at) else parse_record)(data, at)
        if record:
            if good < at:
                yield good, at, None
            yield at, record.end, record
            at = good = record.end
        else:
            later = _BEGIN.search(data, at + 1)
            at = later.start() if later else len(data)
    if good < len(data):
        yield good, len(data), None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of all archives below ``path``, and one for each damaged stretch.

    A damaged stretch has only ``path``, ``offset``, ``length`` and ``problem``.
    ``offset`` and ``length`` are in bytes of the file.  Files are read whole, one
    at a time, so an archive must fit into a task's memory.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                rows = []
                for start, end, record in salvage(bytes(data)):
                    found = record.headers if record else {}
                    rows.append((file, start, end - start, found.get("warc-type"), _bare(found.get("warc-record-id")),
                                 _bare(found.get("warc-refers-to")), found.get("warc-target-uri"),
                                 found.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 len(record.payload) if record else None, None if record else "no valid record"))
                yield pd.DataFrame(rows, columns=[f.split()[0] for f in _FIELDS.split(", ")]).astype({"payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(read, _FIELDS)


def _bare(name: str | None) -> str | None:
    return name.strip("<>") if name else None


def resolve_pages(records: DataFrame, key_type: str) -> DataFrame:
    """The page behind every record; a revisit takes size and digest from the record that it refers to."""
    def key(name: str) -> Column:
        return F.expr(f"try_cast(substring({name}, {len(_ID) + 1}) as {key_type})")

    records = records.filter("problem is null")
    full = records.filter("record_type = 'response'").select(F.col("record_id").alias("full_id"),
                                                             F.col("payload_bytes").alias("full_bytes"))
    revisits = records.filter("record_type = 'revisit'").join(full.dropDuplicates(["full_id"]),
                                                              F.col("refers_to") == F.col("full_id"), "left")
    columns = [key("record_id").alias("page_id"), "payload_digest", "record_type", key("refers_to").alias("refers_to")]
    return (records.filter("record_type = 'response'").select(*columns, "payload_bytes")
            .union(revisits.select(*columns, F.col("full_bytes").alias("payload_bytes")))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
