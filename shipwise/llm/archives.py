"""Web archives (WARC): writing pages as archive files and reading them back.

Archives are folders of ``.warc.gz`` files with one gzip member per record, as
crawlers write them.  A task writes whole files of a bounded size under names of
its own, and a Parquet list names those of the tasks that finished, so files of
lost or repeated tasks are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.frames import join_groups
from shipwise.session import cut_lineage

CHUNK = 1 << 20
PAGE = "urn:page:"
GZIP_START = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _fields(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *[f"{name}: {value}" for name, value in fields.items() if value is not None]]
    return "\r\n".join(lines).encode() + END


def record_bytes(record: dict, date: str) -> bytes:
    """One record: its header, the page's HTTP header and, but for revisits, the page."""
    payload = record["payload"] or b""
    digest = sha256(payload).hexdigest()
    revisit = record["refers_to"] is not None
    http = _fields("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    # White space would end a header line or an address.
    url = re.sub(r"[\s\x00-\x1f]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), record["url"] or "about:blank")
    header = _fields("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{record['refers_to']}>" if revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    return header + block + END


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 1 << 28) -> None:
    """Write ``record_id, url, payload, refers_to`` as archive files below ``folder``.

    ``refers_to`` names the record with the same payload, where the page revisits
    one; only others store their payload.  A null payload is empty, a null address
    becomes ``about:blank``, and repeated rows are repeated records.  ``folder`` is
    a path or URI that all executors reach; a file ends once it has ``file_bytes``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        out = name = None
        for batch in batches:
            for row in range(len(batch)):
                record = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                out.write(gzip.compress(record_bytes(record, date), 6))
                if out.tell() >= file_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"name": [name]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name]})

    columns = ["record_id", "url", F.col("payload").cast("binary").alias("payload"), "refers_to"]
    pages.select(*columns).mapInArrow(write, "name string").write.parquet(f"{folder}/files")


class Members:
    """Decompresses the gzip members of a stream one after the other, in pieces."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.data = self.back = b""

    def begin(self) -> bool:
        """Go to the next member; False at the end of the stream."""
        self.data = self.data or self.stream.read(CHUNK)
        self.member, self.back = zlib.decompressobj(wbits=31), b""
        return bool(self.data)

    def read(self, most: int = CHUNK) -> bytes:
        """The member's next bytes, none at its end."""
        if self.back:
            found, self.back = self.back[:most], self.back[most:]
            return found
        while not self.member.eof:
            self.data = data = self.data or self.stream.read(CHUNK)
            found = self.member.decompress(data, most)
            self.data = self.member.unused_data or self.member.unconsumed_tail
            if found:
                return found
            if not data and not self.member.eof:
                raise ValueError("the archive ends within a record")
        return b""

    def header(self) -> tuple[dict[str, str], bytes]:
        """Fields up to the next empty line, by lower-case name, and their text."""
        text = b""
        while END not in text:
            more = self.read()
            if not more:
                raise ValueError("a header has no end")
            text += more
        text, _, self.back = text.partition(END)
        lines = [line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:]]
        return {name.strip().lower(): value.strip() for name, _, value in lines}, text + END

    def skip(self) -> None:
        """Go to the member's end or, where it is damaged, to the next place
        where one may begin."""
        try:
            while self.read():
                pass
            return
        except (ValueError, zlib.error):
            self.data = self.data[1:]
        while (at := self.data.find(GZIP_START)) < 0:
            more = self.stream.read(CHUNK)
            self.data = self.data[-2:] + more if more else b""
            if not more:
                return
        self.data = self.data[at:]


class Digest:
    """Compares data with a digest such as ``sha256:<hex>`` or ``sha1:<base 32>``."""

    def __init__(self, expected: str | None):
        name, _, self.value = (expected or "sha256:").partition(":")
        self.hash = hashlib.new(name.lower().replace("-", ""))

    def holds(self) -> bool:
        texts = [self.hash.hexdigest(), b32encode(self.hash.digest()).decode().lower()]
        return not self.value or self.value.lower() in texts


def read_record(members: Members, keep_payload: bool) -> dict:
    """Read the member's record to its end and check its length and digests."""
    fields, _ = members.header()
    revisit = fields["warc-type"] == "revisit"
    named = fields.get("warc-payload-digest")
    block, payload = Digest(fields.get("warc-block-digest")), Digest(None if revisit else named)
    left, http = int(fields["content-length"]), {}
    if fields.get("content-type", "").startswith("application/http"):
        http, text = members.header()
        block.hash.update(text)
        left -= len(text)
    size, kept = left, []
    while left > 0:
        data = members.read(min(left, CHUNK))
        if not data:
            raise ValueError("a record is shorter than its content length")
        block.hash.update(data)
        payload.hash.update(data)
        kept += [data] * keep_payload
        left -= len(data)
    if left or members.read(len(END) + 1) != END or members.read(1):
        raise ValueError("a record is longer than its content length")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": int(http["content-length"]) if revisit and "content-length" in http else size,
        "payload_digest": named or f"sha256:{payload.hash.hexdigest()}",
        "payload": b"".join(kept) if keep_payload and not revisit else None,
        "problem": None if block.holds() and payload.holds() else "a digest differs",
    }


RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string()),
])


def read_archives(files: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Read every record of some archives, each file from its start to its end.

    ``files`` has a ``path`` (or URI) per archive.  Returns ``record_id, record_type,
    url, refers_to, payload_bytes, payload_digest, payload`` (null for revisits,
    and for all records without ``keep_payload``) and ``problem``.  The size and
    digest of a revisit are those of the payload it refers to.  A record whose
    digest differs says so; one that can't be read is a row with its problem only,
    and reading goes on with the next record.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            system, place = fs.FileSystem.from_uri(path)
            with system.open_input_stream(place, compression=None) as stream:
                members, records, size = Members(stream), [], 0
                while members.begin():
                    try:
                        record = read_record(members, keep_payload)
                    except (ValueError, KeyError, zlib.error) as error:
                        record = {"problem": f"{type(error).__name__}: {error}"}
                        members.skip()
                    records.append(record)
                    size += len(record.get("payload") or b"")
                    if len(records) == 1000 or size > 1 << 25:
                        yield pa.RecordBatch.from_pylist(records, RECORD)
                        records, size = [], 0
                yield pa.RecordBatch.from_pylist(records, RECORD)

    # Each file goes to a task of its own.
    schema = ("record_id string, record_type string, url string, refers_to string, payload_bytes bigint, "
              "payload_digest string, payload binary, problem string")
    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, schema)


def archive_pages(pages: DataFrame, folder: str, smallest: int = 100) -> DataFrame:
    """Archive the html of ``pages`` below ``folder`` and read the archives back.

    Of pages with equal html of at least ``smallest`` bytes, the one with the
    smallest ``page_id`` stores it and the others revisit that page.  Returns per
    record ``page_id, payload_bytes, payload_digest, record_type, refers_to`` (a
    page_id) and ``problem``, all as read from the archives.

    Null html is empty.  Repeated rows with the smallest id all store their html;
    without an id, a page refers to the first copy that has one, if any.
    """
    html = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    html = html.withColumn("digest", F.when(F.octet_length("payload") >= smallest, F.sha2("payload", 256)))
    copies = html.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    with_first = join_groups(html, cut_lineage(copies), "digest", "copies", "left")
    address = lambda page_id: F.concat(F.lit(PAGE), page_id)
    write_archives(with_first.select(
        F.coalesce(address(F.col("page_id")), F.lit(PAGE)).alias("record_id"), "url", "payload",
        F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), address(F.col("first_id"))).alias("refers_to"),
    ), folder)

    files = pages.sparkSession.read.parquet(f"{folder}/files")
    records = read_archives(files.select(F.concat(F.lit(f"{folder}/"), "name").alias("path")), keep_payload=False)
    page = lambda column: F.nullif(F.replace(column, F.lit(PAGE), F.lit("")), F.lit("")).cast(
        pages.schema["page_id"].dataType).alias("page_id")
    return records.select(
        page(F.col("record_id")), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", page(F.col("refers_to")).alias("refers_to"), "problem",
    )
