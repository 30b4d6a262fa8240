"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file starts with a version block that names the fields of its header
lines; each record is such a line and as many bytes as it declares. The converter
derives what WARC asks for and ARC lacks: record identifiers, timestamps, types
and digests. A payload stored before becomes a revisit of its first record. Old archives
are often damaged: what cannot be read is set aside with the reason, and reading goes on
at the next header line.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.staging import staged

#: Fields of an ARC header line by the version that the file declares.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length".split(),
    "2": ("URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
          "Archive-length").split(),
}
#: Payloads under so many bytes are stored again instead of referred to.
LEAST_REVISIT_BYTES = 100
#: Bytes of payloads handed from Python to Spark at once, about.
BATCH_BYTES = 4_000_000

#: Compressed bytes given to the decompressor at once.
UNZIPPED_TOGETHER = 65_536

ARC_SCHEMA = ("record_id string, url string, ip string, date string, type string, "
              "http binary, payload binary, problem string")
WARC_SCHEMA = "headers map<string,string>, http binary, payload binary"

GZIP = b"\x1f\x8b\x08"
#: A line that can begin a record: a date and more fields, of which the last is a number.
HEADER_LINE = re.compile(rb"\n(?=[^\n]* \d{8,14} [^\n]* \d+\r?\n)")


def unzipped(content: bytes) -> bytes:
    """The archive without compression, whether it is one gzip member or one for each record.

    A damaged member ends where it can no longer be read, and the next one follows.
    """
    if not content.startswith(GZIP):
        return content
    parts, at, member, begun = [], 0, zlib.decompressobj(wbits=31), 0
    while at < len(content):
        piece = content[at:at + UNZIPPED_TOGETHER]
        try:
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
            over = member.eof
        except zlib.error:
            at, over = begun + 1, True
        if over:
            at = begun = content.find(GZIP, at)
            if at < 0:
                break
            member = zlib.decompressobj(wbits=31)
    return b"".join(parts)


def split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """The HTTP header of a record's block with the empty line after it, if there is one, and the payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = re.search(rb"\n\r?\n", block)
    return (block, b"") if end is None else (block[:end.end()], block[end.end():])


def _header_fields(line: bytes, fields: list[str]) -> dict[str, str] | None:
    """The values of a header line, of which the URL may contain spaces; None if it is none."""
    values = line.decode("latin-1").strip("\r\n").rsplit(" ", len(fields) - 1)
    record = dict(zip(fields, values))
    date, length = record.get("Archive-date", ""), values[-1]
    return record if len(values) == len(fields) and re.fullmatch(r"\d{8,14}", date) and length.isdecimal() else None


def _version_block(data: bytes) -> tuple[list[str], int]:
    """The fields that the file's header lines have, and where its records begin."""
    line, newline, _ = data.partition(b"\n")
    length = line.split(b" ")[-1].strip()
    if not line.startswith(b"filedesc:") or not length.isdigit():
        return ARC_FIELDS["1"], 0
    end = len(line + newline) + int(length)
    about = data[len(line + newline):end].decode("latin-1").split("\n")
    named = about[1].split() if len(about) > 1 else []
    known = named if named[-1:] == ["Archive-length"] else ARC_FIELDS.get(about[0].split(" ", 1)[0], ARC_FIELDS["1"])
    return known, end


def arc_records(path: str, content: bytes) -> Iterator[dict]:
    """The records of an ARC file, without its version block.

    Identifiers depend on the file's path, the record's place in it and its
    header line, so that converting again gives the same ones. What is no record, or
    ends before its declared length, comes with its bytes and the ``problem``.
    """
    data = unzipped(content)
    fields, at = _version_block(data)
    while at < len(data):
        end = data.find(b"\n", at) + 1 or len(data)
        line = data[at:end]
        if not line.strip():
            at = end
            continue
        record = _header_fields(line, fields)
        if record is None:
            after = HEADER_LINE.search(data, at)
            end = after.end() if after else len(data)
            http, payload, problem, record = None, data[at:end], "no header line", {}
        else:
            start, end = end, end + int(record["Archive-length"])
            http, payload = split_http(data[start:end])
            problem = "ends early" if end > len(data) else None
        date = record.get("Archive-date", "").ljust(14, "0")
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at} {line[:1000]!r}')}",
               "url": record.get("URL"), "ip": record.get("IP-address"),
               "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z" if record else None,
               "type": record.get("Content-type"), "http": http, "payload": payload, "problem": problem}
        at = end


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of a WARC file: header fields, HTTP header and payload."""
    data, at = unzipped(content), 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode(errors="replace").split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(headers["Content-Length"])
        http, payload = split_http(data[end + 4:at])
        yield {"headers": list(headers.items()), "http": http, "payload": payload}


def _read(files: DataFrame, schema: str, parse) -> DataFrame:
    """Rows of ``schema`` that ``parse`` finds in files given by ``path`` and ``content``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(*map(batch.column, ("path", "content"))):
                for row in parse(path.as_py(), content.as_py()):
                    rows.append(row)
                    size += len(row["payload"]) + len(row["http"] or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema([(name, pa.map_(pa.string(), pa.string()) if name == "headers" else
                        pa.binary() if name in ("http", "payload") else pa.string()) for name in names])
    return files.select("path", "content").mapInArrow(records, schema)


def read_arc(files: DataFrame) -> DataFrame:
    """The records of ARC files, a row each; ``files`` is as Spark's binaryFile source reads them.

    Rows with a ``problem`` hold bytes that are no whole record.
    """
    return _read(files, ARC_SCHEMA, arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder, a row each."""
    return _read(spark.read.format("binaryFile").load(path), WARC_SCHEMA,
                 lambda _, content: warc_records(content))


def _digest(payload: Column) -> Column:
    return F.sha2(payload, 256)


def write_warc(records: DataFrame, path: str, order: Column) -> None:
    """Write ARC records as gzip-compressed WARC files into the new folder ``path``.

    Of records with equal payloads of LEAST_REVISIT_BYTES or more, the first by
    ``order`` (null last, then by identifier) is a response and the others revisit
    it, without storing the payload again. A missing HTTP header makes a resource
    record. Rows with a ``problem`` are left out. The files come from Spark's own writer, so a lost task leaves nothing
    half written. No records make an empty archive.
    """
    records = records.filter("problem is null")
    size, digest = F.octet_length("payload"), _digest(F.col("payload"))
    large = staged(records.filter(size >= LEAST_REVISIT_BYTES).select(
        "record_id", digest.alias("digest"), order.isNull().alias("unordered"), order.alias("order")),
        "warc")
    firsts = (large.groupBy("digest").agg(
        F.min(F.struct("unordered", "order", "record_id")).alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1").select("digest", F.col("first.record_id").alias("refers_to")))
    revisits = (large.join(staged(firsts, "warc"), "digest").filter("record_id <> refers_to")
                .select("record_id", "refers_to").distinct())
    rows = records.join(staged(revisits, "warc"), "record_id", "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.coalesce(F.col("http").cast("string"), F.lit(""))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    kind = (F.when(revisit, "revisit").when(F.col("http").isNull(), "resource").otherwise("response"))
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": F.concat(F.lit("<"), "record_id", F.lit(">")),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), digest),
        "WARC-Refers-To": F.concat(F.lit("<"), "refers_to", F.lit(">")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.when(F.col("http").isNull(), F.col("type"))
                         .otherwise("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http) + F.octet_length(body)).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), http, body)
    # A WARC record ends with two line breaks, which the writer puts behind every row.
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").text(path)


def stored_payloads(spark: SparkSession, path: str, key: Column) -> DataFrame:
    """What the WARC files in a folder hold, with each revisit traced to its first record.

    Returns ``key`` (an expression over the records), ``record_type``, the key of the record
    that it ``refers_to``, and size and digest of the full payload: those of what was
    read, and for a revisit those of the first record.
    """
    headers = F.col("headers")
    records = staged(read_warc(spark, path).select(
        key.alias("key"), headers["WARC-Type"].alias("record_type"), headers["WARC-Record-ID"].alias("record_id"),
        headers["WARC-Refers-To"].alias("first_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        _digest(F.col("payload")).alias("payload_digest")), "warc")
    stored = records.filter("record_type <> 'revisit'")
    first = stored.select(F.col("record_id").alias("first_id"), F.col("key").alias("refers_to"),
                          "payload_bytes", "payload_digest").dropDuplicates(["first_id"])
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(first, "first_id")
    columns = ["key", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    return stored.withColumn("refers_to", F.lit(None).cast(records.schema["key"].dataType)).select(columns).union(
        revisits.select(columns))
