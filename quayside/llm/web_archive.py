"""WARC archives: a writer that stores equal payloads once, and a reader that splits files."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.scratch import Scratch
from quayside.session import work_dir
from quayside.sources.tables import read_table

#: Shorter payloads are always written in full.
REVISIT_BYTES = 1000
SPLIT_BYTES = 16 << 20

_READ_BYTES = 1 << 16
_MAGIC = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 31  # zlib's window setting for gzip members


def _member(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    record = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    return packer.compress(record) + packer.flush()


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        path = f"{base}/{uuid.uuid4().hex}.warc.gz"
        size = 0
        out = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                    size += out.write(_member([("WARC-Type", "warcinfo"), ("WARC-Date", date), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
                                               ("Content-Type", "application/warc-fields")], b"software: quayside\r\n"))
                payload = (row["html"] or "").encode()
                revisit = row["is_revisit"]
                block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                url = row["url"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"])
                size += out.write(_member([
                    ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Date", date), ("WARC-Record-ID", _page_urn(row["page_id"])),
                    ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha1:{hashlib.sha1(payload).hexdigest()}"),
                    ("WARC-Profile", _PROFILE if revisit else None), ("WARC-Refers-To", _page_urn(row["refers_to"]) if revisit else None),
                    ("Content-Type", "application/http; msgtype=response")], block if revisit else block + payload))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path], "bytes": [size]})

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a WARC record for each row of ``pages`` (``page_id, url, html``); returns ``file, bytes`` of each archive.

    Each record is a gzip member of its own. Of records with equal payloads of at least
    1000 bytes, that with the largest ``page_id`` is the response and the others revisit
    it; rows that share this id are all responses. A null ``html`` is an empty payload.

    ``folder`` is any URI that pyarrow and Spark's executors can write. A task that is
    run again writes a new file, and only files of finished tasks are returned.
    """
    scratch = Scratch(pages.sparkSession, "archive-digests")
    digest = F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha1(F.encode("html", "UTF-8")))
    keyed = pages.select("page_id", "url", "html", digest.alias("digest"))
    copied = scratch.save("copied", keyed.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("records")).where("records > 1").drop("records"))
    revisits = F.coalesce(F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to")), F.lit(False))
    rows = keyed.join(copied, "digest", "left").select("page_id", "url", "html", "refers_to", revisits.alias("is_revisit"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return scratch.save("files", rows.mapInArrow(_write(folder, date), "file string, bytes long"))


class _Window:
    """A file read forwards in blocks, of which only the part still needed is held."""

    def __init__(self, source: pa.NativeFile, at: int):
        self.source, self.at, self.data = source, at, b""
        source.seek(at)

    def more(self) -> bool:
        block = self.source.read(_READ_BYTES)
        self.data += block
        return bool(block)

    def skip(self, count: int) -> None:
        self.data, self.at = self.data[count:], self.at + count


def _starts_record(window: _Window, at: int) -> bool:
    """Whether a gzip member that begins with a WARC header lies at this place of the window."""
    while len(window.data) < at + 512 and window.more():
        pass
    try:
        return zlib.decompressobj(_GZIP).decompress(window.data[at:at + 512], 5) == b"WARC/"
    except zlib.error:
        return False


def _records(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records whose member begins in ``[start, end)``."""
    window = _Window(source, start)
    while window.at < end:  # to the first member of the range
        found = window.data.find(_MAGIC)
        if found < 0:
            window.skip(max(0, len(window.data) - len(_MAGIC) + 1))
            if not window.more():
                return
        elif _starts_record(window, found):
            window.skip(found)
            break
        else:
            window.skip(found + 1)
    while window.at < end and (window.data or window.more()):
        unpacker, parts = zlib.decompressobj(_GZIP), []
        while not unpacker.eof:
            if not window.data and not window.more():
                raise ValueError(f"archive ends within a record at byte {window.at}")
            parts.append(unpacker.decompress(window.data))
            window.skip(len(window.data) - len(unpacker.unused_data))
        yield b"".join(parts)


def _parse(record: bytes) -> dict[str, object] | None:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^Content-Length:\s*(\d+)", http)
    revisit = fields["WARC-Type"] == "revisit"
    page = {name: re.fullmatch(r"<urn:page:(\d*|-\d+)>", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To")}
    ids = {name: int(m[1]) if m and m[1] else None for name, m in page.items()}
    return {
        "page_id": ids["WARC-Record-ID"], "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": ids["WARC-Refers-To"], "payload": None if revisit else payload,
        "payload_bytes": int(length[1]) if revisit and length else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest()}


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        rows, held = [], 0
        for batch in batches:
            for part in batch.to_pylist():
                with store.open_input_file(part["file"]) as source:
                    for record in _records(source, part["start"], part["end"]):
                        if row := _parse(record):
                            rows.append(row)
                            held += len(record)
                        if held >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return read


def read_archives(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest`` of every record.

    ``files`` has ``file, bytes``. Files are read in ranges of ``split_bytes`` by separate
    tasks. A task looks for gzip's magic number in its range, takes the first place where
    a member decodes to a WARC header, and reads the records that begin in the range, the
    last one beyond its end. A revisit has no payload; its length and digest are those of
    the full payload.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    ranges = files.select("file", starts.alias("start"), "bytes").select(
        "file", "start", F.least(F.col("start") + split_bytes, "bytes").alias("end"))
    types = ("page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")
    return ranges.repartition(F.col("file"), F.col("start")).mapInArrow(_read(folder), types)


def run_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages and reads them back: what each record holds, without the payload."""
    folder = work_dir(spark, "archives", create=False)
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    files = write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
