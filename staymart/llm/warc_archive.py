"""Writing pages as WARC archives and reading archives back, damaged ones included."""

from __future__ import annotations

import datetime
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads under this many bytes are stored again rather than referred to.
REVISIT_BYTES = 1000
#: Packed bytes after which a file ends; only a single record can make one much longer.
FILE_BYTES = 32_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
_GZIP = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_LINE_OR_MEMBER = re.compile(_VERSION_LINE.pattern + b"|" + re.escape(_GZIP))
#: Packed bytes unpacked at a time.
_STEP = 1 << 16


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records as gzip members, put together to whole files of about FILE_BYTES.

    The text writer ends each file with a zero byte. That is the last byte of any member
    under 16 MB, so it is left to the writer; after a longer one comes an empty member.
    """

    def file(members: list[bytes]) -> pa.RecordBatch:
        if members[-1][-1]:
            members.append(gzip.compress(b"", mtime=0))
        return pa.RecordBatch.from_pydict({"value": pa.array([b"".join(members)[:-1]], pa.binary())})

    members, size = [], 0
    for batch in batches:
        for record in batch["value"]:
            members.append(gzip.compress(record.as_py() + END, mtime=0))
            size += len(members[-1])
            if size >= FILE_BYTES:
                yield file(members)
                members, size = [], 0
    if members:
        yield file(members)


def write_archive(pages: DataFrame, folder: str, captured: datetime.datetime | None = None) -> None:
    """Writes one record per page (page_id, url, html) into `folder`, a new one.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least
    REVISIT_BYTES, the page with the largest page_id is the response and the others are
    revisit records that refer to it; an exact copy of that row is a response as well.
    Repeated rows give a record each; other columns are ignored. Every record is a gzip
    member of its own, dated `captured` (UTC; now by default).
    """
    date = (captured or datetime.datetime.now(datetime.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce("html", F.lit(""))
    page = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), "html")
    large = page.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("digest"))
    first = large.groupBy("digest").agg(F.max("page_id").alias("first"), F.min("page_id").alias("low"))
    refers = large.join(first.where("low != first"), "digest").where("page_id != first")
    refers = refers.select("page_id", "digest", "first").distinct()
    page = page.withColumn("digest", F.sha1(F.encode(body, "UTF-8")))
    page = page.join(refers, ["page_id", "digest"], "left")
    again = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n"))
    block = F.when(again, http).otherwise(F.concat(http, body))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.when(again, f"WARC-Profile: {PROFILE}"),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first", F.lit(">")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    records = page.select(F.encode(F.concat(head, F.lit("\r\n\r\n"), block), "UTF-8").alias("value"))
    files = records.mapInArrow(_pack, "value binary").select(F.col("value").cast("string"))
    files.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder)


def _record(data: bytes, at: int) -> tuple[dict, int] | None:
    """The sound record that starts at a version line, and where it ends."""
    stop = data.find(END, at)
    if not _VERSION_LINE.match(data, at) or stop < 0:
        return None
    lines = data[at:stop].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return None
    begin, end = stop + 4, stop + 4 + int(length)
    if data[end : end + 4] != END:
        return None
    block, size = data[begin:end], None
    if "msgtype=response" in fields.get("content-type", ""):
        http, _, block = block.partition(END)
        found = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(found[1]) if found else None
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    if kind != "revisit":
        actual = hashlib.sha1(block).hexdigest()
        if re.fullmatch(r"sha1:[0-9a-f]{40}", digest) and digest[5:] != actual:
            return None
        size, digest = len(block), actual
    return {
        "record_id": fields.get("warc-record-id"), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"), "payload_digest": digest.removeprefix("sha1:"), "payload_bytes": size,
        "payload": block if kind != "revisit" else None,
    }, end + 4


def _unpack(data: bytes, at: int) -> tuple[bytes, int | None]:
    """What can be unpacked of the gzip member at `at`, and where it ends (None if damaged or cut)."""
    member, text, packed = zlib.decompressobj(31), bytearray(), memoryview(data)
    while at < len(data) and not member.eof:
        before, piece = member.copy(), packed[at : at + _STEP]
        try:
            text += member.decompress(piece)
        except zlib.error:
            # Byte by byte, to keep all that comes before the damage.
            try:
                for i in range(len(piece)):
                    text += before.decompress(piece[i : i + 1])
            except zlib.error:
                pass
            return bytes(text), None
        at += len(piece)
    return bytes(text), at - len(member.unused_data) if member.eof else None


def salvage(data: bytes, members: bool = True) -> Iterator[dict]:
    """Every sound record of an archive, and the byte ranges that hold none.

    Reads plain records and, with `members`, gzip members of one or more records. After a
    record whose length, end mark or digest is wrong, or a member that can't be unpacked,
    reading goes on at the next version line or member header from which a sound record
    follows. What lies between is a row of record_type `quarantined`.

    offset and length are those of the record or gap in `data`. For what was found within
    a member they are the member's, and member_offset and member_length tell the place in
    its unpacked text. A damaged member gives the records before the damage and a
    quarantined row for the rest, whose member_length is None.
    """
    marks = _VERSION_LINE_OR_MEMBER if members else _VERSION_LINE
    at = gap = 0
    while at < len(data):
        rows: list[dict] = []
        upto = None
        if members and data.startswith(_GZIP, at):
            text, upto = _unpack(data, at)
            rows = list(salvage(text, members=False))
            sound = any(r["record_type"] != "quarantined" for r in rows) or (upto is not None and not text)
            if sound and upto is None:
                if rows[-1]["record_type"] != "quarantined":
                    rows.append({"record_type": "quarantined", "offset": len(text)})
                rows[-1]["length"] = None
            rows = [r | {"member_offset": r["offset"], "member_length": r["length"]} for r in rows]
        elif found := _record(data, at):
            rows, upto, sound = [found[0]], found[1], True
        else:
            sound = False
        if upto is None:
            following = marks.search(data, at + 1)
            upto = following.start() if following else len(data)
        if sound:
            if gap < at:
                yield {"record_type": "quarantined", "offset": gap, "length": at - gap}
            for row in rows:
                yield row | {"offset": at, "length": upto - at}
            gap = upto
        at = upto
    if gap < len(data):
        yield {"record_type": "quarantined", "offset": gap, "length": len(data) - gap}


_FIELDS = {
    "record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(), "refers_to": pa.string(),
    "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary(), "offset": pa.int64(), "length": pa.int64(),
    "member_offset": pa.int64(), "member_length": pa.int64(),
}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file", pa.string()), *_FIELDS.items()])
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            rows, size = [], 0
            for record in salvage(content.as_py()):
                rows.append({"file": path.as_py(), **record})
                size += record.get("payload_bytes") or 0
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the folder's archives and the byte ranges put in quarantine.

    Columns: file, record_id, record_type, target_uri, refers_to, payload_digest,
    payload_bytes, payload (null for revisits), offset, length, member_offset,
    member_length (see `salvage`). Empty files give no rows. A task holds a file and one
    unpacked member of it, so files must stay under 2 GB.
    """
    types = {"string": "string", "int64": "long", "binary": "binary"}
    schema = ", ".join(["file string", *[f"{k} {types[str(v)]}" for k, v in _FIELDS.items()]])
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(_read, schema)
