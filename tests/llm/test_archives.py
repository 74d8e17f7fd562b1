import base64
import gzip
import hashlib
import io
import random

from shipwise.llm.archives import Members, archive_pages, read_archives, read_record, write_archives

SCHEMA = "page_id bigint, url string, html string, digest string, copies bigint, first_id string, payload string"


def pages(spark, rows):
    return spark.createDataFrame([(*row, "d", 1, "f", "p") for row in rows], SCHEMA)


def test_archived_pages(spark, scratch):
    draw = random.Random(3)
    htmls = [f"<p>{'é' * draw.randrange(200)} {i}</p>" for i in range(40)] + ["", None, "a" * 100, "a" * 99, "漢" * 1_500_000]
    rows = [(i * 3, f"http://h.test/{i} \n x", draw.choice(htmls)) for i in range(400)]
    rows += [(5000 + i, None, "b" * 300) for i in range(200)]  # one text on a third of all pages
    found = archive_pages(pages(spark, rows), scratch).collect()

    first = {}
    for page_id, _, html in rows:
        first.setdefault(html, page_id)
    expected = set()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        again = len(payload) >= 100 and first[html] != page_id
        expected.add((page_id, len(payload), hashlib.sha256(payload).hexdigest(),
                      "revisit" if again else "response", first[html] if again else None, None))
    assert len(found) == len(rows) and set(map(tuple, found)) == expected


def test_records_round_trip(spark, scratch):
    rows = [(i, f"http://h.test/{i}", "x" * i * 1000) for i in range(60)]
    frame = pages(spark, rows).selectExpr("concat('urn:n:', page_id) record_id", "url", "html payload",
                                          "if(page_id = 7, 'urn:n:6', null) refers_to")
    write_archives(frame.repartition(2), scratch, file_bytes=2000)
    files = spark.read.parquet(f"{scratch}/files").selectExpr(f"'{scratch}/' || name path")
    assert files.count() > 2
    found = {r.record_id: (r.url, r.payload, r.refers_to) for r in read_archives(files).collect()}
    assert found == {f"urn:n:{i}": (u, None if i == 7 else bytearray(h.encode()), "urn:n:6" if i == 7 else None)
                     for i, u, h in rows}


def test_odd_pages(spark, tmp_path):
    rows = [(None, None, None), (None, "u", "a" * 200), (4, "u", "a" * 200), (4, "u", "a" * 200), (5, "", "a" * 200)]
    found = archive_pages(pages(spark, rows), f"{tmp_path}/odd").collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in found) == [
        ("4", "response", None), ("4", "response", None), ("5", "revisit", 4),
        ("None", "response", None), ("None", "revisit", 4)]
    assert archive_pages(pages(spark, []), f"{tmp_path}/none").collect() == []


def other_record(body: bytes, digest: str, length: int) -> bytes:
    """A record as another program might write it."""
    return gzip.compress(
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nContent-Type: text/plain\r\n"
        f"WARC-Payload-Digest: {digest}\r\nContent-Length: {length}\r\n\r\n".encode() + body + b"\r\n\r\n")


def test_damaged_records_are_reported(spark, tmp_path):
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    good = other_record(b"body", sha1, 4)
    # damaged on purpose: another text, wrong lengths, a broken and a cut-off member
    parts = [good, other_record(b"tale", sha1, 4), other_record(b"body", sha1, 3), other_record(b"body", sha1, 400),
             good[:40] + b"\xff\xff\xff" + good[43:], good, good[:-20]]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(parts))
    files = spark.createDataFrame([(str(tmp_path / "a.warc.gz"),)], "path string")
    found = read_archives(files).collect()
    assert [r.problem is None for r in found if r.payload == b"body"] == [True, True]
    assert [r.payload for r in found if r.problem == "a digest differs"] == [b"tale"]
    assert len(found) >= 7


def test_reads_in_small_pieces():
    class Slow(io.BytesIO):
        def read(self, size=-1):
            return super().read(min(size, 7))

    members = Members(Slow(other_record(b"b" * 100_000, "sha256:" + hashlib.sha256(b"b" * 100_000).hexdigest(), 100_000) * 2))
    while members.begin():
        record = read_record(members, True)
        assert record["payload_bytes"] == 100_000 and record["problem"] is None
    assert record["payload"] == b"b" * 100_000
