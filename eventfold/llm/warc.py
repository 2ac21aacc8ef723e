"""WARC archives of web pages: written by Spark tasks, read back by byte ranges.

Every record is a gzip member of its own, so an archive can be read from any place: a task
takes a range of bytes, looks for gzip's magic numbers, accepts a place where the member
decodes to a WARC header, and then reads record after record.  It owns the records that start
in its range, also where the last one ends beyond it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.shared_keys import look_up
from eventfold.session import ship_package

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
#: Every version of the format that is read begins so.
START = b"WARC/1."
READ_BYTES = 1 << 20
#: A new archive begins after so many bytes.
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 64 << 20

MANIFEST = "path string, n_bytes long, n_records long"
RECORD = "record_id string, record_type string, uri string, date string, refers_to string, payload_digest string, payload_bytes long, payload binary, path string, position long"


def as_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: of equal payloads of ``least_bytes`` or more, the largest id is kept whole.

    Null for the record that is kept whole, for short payloads and for those without a copy.
    Repeated rows of the largest id are all kept whole.  Columns of ``pages`` must not begin
    with an underscore or be named ``refers_to``.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    long = F.octet_length(payload) >= least_bytes
    digests = pages.filter(long).select(F.sha2(payload, 256).alias("_digest"), F.col(id_col).alias("_id"))
    latest = digests.groupBy("_digest").agg(F.max("_id").alias("_latest"), F.count("*").alias("n")).filter("n > 1")
    rows = look_up(pages.filter(long).withColumn("_digest", F.sha2(payload, 256)), latest, ["_digest"], id_col)
    refers_to = F.when(~F.col("_latest").eqNullSafe(F.col(id_col)), F.col("_latest"))
    rows = rows.withColumn("refers_to", refers_to).select(*pages.columns, "refers_to")
    return rows.unionByName(pages.filter(~long).withColumn("refers_to", F.lit(None).cast(pages.schema[id_col].dataType)))


def _header(name: str, value: str | None) -> bytes:
    """A header line; line breaks in a value, which would end it, are escaped."""
    return b"" if value is None else f"{name}: {value.replace(chr(13), '%0D').replace(chr(10), '%0A')}\r\n".encode()


def record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member with a response record, or a revisit that leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = VERSION + _header("WARC-Type", "response" if refers_to is None else "revisit") + _header("WARC-Record-ID", f"<{record_id}>") + _header("WARC-Date", date) + _header("WARC-Target-URI", uri)
    head += _header("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode())
    if refers_to is not None:
        head += _header("WARC-Refers-To", f"<{refers_to}>") + _header("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head += _header("Content-Type", "application/http; msgtype=response") + _header("Content-Length", str(len(block)))
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Lazily write a record for each row of ``record_id``, ``uri``, ``payload`` and ``refers_to``.

    Gives a row for each finished archive.  Every attempt of a task writes files of its own,
    so what a lost or repeated attempt left is in no returned row and is never read.  The
    rows must be stored before they are used twice.
    """
    ship_package(pages.sparkSession)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, path, size, n = None, "", 0, 0

        def manifest() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size]), pa.array([n])], ["path", "n_bytes", "n_records"])

        for batch in batches:
            columns = [batch.column(c) for c in ("record_id", "uri", "payload", "refers_to")]
            for row in zip(*columns, strict=True):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    path, size, n = f"{folder}/{name}", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record_id, uri, payload, refers_to = (x.as_py() for x in row)
                member = record(record_id, uri, date, (payload or "").encode(), refers_to)
                out.write(member)
                size, n = size + len(member), n + 1
                if size >= ARCHIVE_BYTES:
                    yield manifest()
                    out = None
        if out is not None:
            yield manifest()

    return pages.select("record_id", "uri", "payload", "refers_to").mapInArrow(written, MANIFEST)


class _Members:
    """Gzip members of a file that start in a range of bytes and hold WARC records."""

    def __init__(self, source, start: int, stop: int):
        self.source, self.stop, self.at, self.held = source, stop, start, b""

    def _more(self, place: int) -> bytes:
        return self.source.read_at(READ_BYTES, place)

    def __iter__(self) -> Iterator[tuple[int, bytes]]:
        while self.at < self.stop:
            if len(self.held) < len(MAGIC):
                self.held = self._more(self.at)
            found = self.held.find(MAGIC)
            if found < 0:
                if len(self.held) < len(MAGIC):
                    return
                keep = len(self.held) - len(MAGIC) + 1  # the numbers may lie across two reads
                self.at, self.held = self.at + keep, b""
                continue
            self.at, self.held = self.at + found, self.held[found:]
            if self.at >= self.stop:
                return
            body, rest, end = self._member()
            if body is None:
                self.at, self.held = self.at + 1, self.held[1:]
                continue
            yield self.at, body
            self.at, self.held = end, rest

    def _member(self) -> tuple[bytes | None, bytes, int]:
        """Decode the member here if it begins as a record does; what follows it, and where."""
        unpacker, parts, data, end, seen = zlib.decompressobj(31), [], self.held, self.at + len(self.held), b""
        try:
            while True:
                parts.append(unpacker.decompress(data))
                if len(seen) < len(START):
                    seen = (seen + parts[-1])[: len(START)]
                    if not START.startswith(seen):
                        return None, b"", 0
                if unpacker.eof:
                    rest = unpacker.unused_data
                    return b"".join(parts) if len(seen) == len(START) else None, rest, end - len(rest)
                data = self._more(end)
                if not data:
                    return None, b"", 0  # cut off
                end += len(data)
        except zlib.error:
            return None, b"", 0


def _hex_digest(stated: str) -> str | None:
    """The hex form of a digest such as ``sha1:`` and 32 letters in base 32."""
    digest = stated.rpartition(":")[2]
    return (base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()) or None


def parse(member: bytes) -> dict:
    """The fields of a record.  A revisit has no payload; its size comes from the HTTP header.

    The payload of an HTTP response or request is what follows its header; other records are
    payload as a whole.
    """
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    out = {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None}
    if out["record_type"] == "revisit":
        sizes = [int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        return out | {"payload_digest": _hex_digest(fields.get("warc-payload-digest", "")), "payload_bytes": sizes[0] if sizes else None, "payload": None}
    return out | {"payload_digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload), "payload": payload}


def read_archives(spark: SparkSession, archives: DataFrame, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """The records of the archives in rows of ``path`` and ``n_bytes``, each exactly once.

    ``payload_digest`` is the lower-case hex SHA-1 of the payload as read, for revisits the
    one they state.  Bytes that are no record, such as a cut-off end, are passed over.
    """
    ship_package(spark)
    starts = F.expr(f"sequence(0L, greatest(n_bytes - 1, 0), {range_bytes}L)")
    ranges = archives.select("path", "n_bytes", F.explode(starts).alias("start"))
    schema = RECORD if with_payload else RECORD.replace("payload binary, ", "")
    names = [c.split()[0] for c in schema.split(", ")]
    types = {"payload_bytes": pa.int64(), "position": pa.int64(), "payload": pa.binary()}
    arrow = pa.schema([(n, types.get(n, pa.string())) for n in names])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as source:
                    rows, held = [], 0
                    for position, member in _Members(source, row["start"], min(row["start"] + range_bytes, row["n_bytes"])):
                        rows.append({k: v for k, v in (parse(member) | {"path": row["path"], "position": position}).items() if k in names})
                        held += len(member) if with_payload else 500
                        if held >= 8 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, arrow)

    # a task for each range: adaptive execution would join ranges, whose rows are tiny
    n = archives.agg(F.sum(F.ceil(F.col("n_bytes") / range_bytes))).first()[0] or 1
    return ranges.repartition(int(n), "path", "start").mapInArrow(records, schema)
