"""Archives made up for the test: small records, some with bytes that are no text."""

import gzip
import hashlib
import random

import pytest

from variantlab.llm.fixity import audit
from variantlab.llm.warc import record_digests


def record(i, payload):
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:made-up:{i}>\r\nContent-Length: {len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


@pytest.fixture
def records():
    draw = random.Random(5)
    payloads = [draw.randbytes(draw.choice([0, 3, 200, 5000])) for _ in range(120)]
    payloads[7], payloads[119] = b"ends in blank lines\r\n\r\n", "fim é aqui\r\n\r\n".encode()
    return [record(i, p) for i, p in enumerate(payloads)]


def store(folder, records):
    (folder / "a").mkdir(parents=True)
    (folder / "a" / "one.warc").write_bytes(b"".join(records[:80]))
    (folder / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records[80:])))
    (folder / "empty.warc").write_bytes(b"")
    (folder / "notes.txt").write_bytes(b"not an archive")
    return str(folder)


@pytest.mark.parametrize("part_bytes", [997, 4096, 1 << 27])
def test_every_record_has_its_place_and_digest(spark, records, tmp_path, part_bytes):
    expected = set()
    for file, of_file in (("a/one.warc", records[:80]), ("two.warc.gz", records[80:])):
        at = 0
        for r in of_file:
            name = r.split(b"Record-ID: ")[1].split(b"\r\n")[0].decode()
            expected.add((file, at, name, hashlib.sha256(r[7:-4]).hexdigest()))
            at += len(r)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        got = [(r.file, r.offset, r.record_id, bytes(r.record).decode()) for r in record_digests(spark, store(tmp_path / "x", records)).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(expected) and set(got) == expected


def test_damaged_and_added_records_are_found(spark, records, tmp_path):
    other = list(records)
    other[11] = other[11][:-5] + b"?" + other[11][-4:]
    other[90] = other[90].replace(b"resource", b"resourcE")
    copies = [record_digests(spark, store(tmp_path / name, rows)) for name, rows in (("first", records), ("second", [*other, record(999, b"new")]))]
    found = {(r.record_id, r.status) for r in audit(*copies).collect()}
    assert found == {("<urn:made-up:11>", "changed"), ("<urn:made-up:90>", "changed"), ("<urn:made-up:999>", "extra")}
