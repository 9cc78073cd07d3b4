"""WARC archives: exact round trips, revisits, filters while reading, foreign files."""

import gzip
import os

import pyarrow as pa
import pytest
from pyarrow import fs

from shopfloor.llm import warc
from shopfloor.llm.warc import page_records, read_records, register, sha1_base32


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    # Pages made up for the test.
    pages = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", "")]
    pages += [(5, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (6, "u", "x" * 300_000), (7, "u", "<p>é</p>"), (None, "u", "<p>é</p>")]
    register(spark)
    folder = str(tmp_path_factory.mktemp("warc") / "archives")
    rows = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, sha1 int")
    page_records(rows).repartition(3).write.format("warc").mode("append").save(folder)
    return folder, pages


def test_round_trip_and_revisits(spark, archive):
    folder, pages = archive
    rows = {r.record_id: r for r in spark.read.format("warc").option("verify", "true").load(folder).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = rows[f"urn:page:{'' if page_id is None else page_id}"]
        last = max(p[0] for p in pages if p[0] and (p[2] or "") == (html or ""))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha1_base32(payload))
        if page_id == last:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", f"urn:page:{last}", None)
    assert rows["urn:page:2"].target_uri == "http://a/2%0D%0AX: y"


def test_filters_are_applied_while_reading(spark, archive, capfd):
    records = spark.read.format("warc").load(archive[0])
    assert records.where("record_type = 'revisit'").count() == 4
    assert records.where("record_type in ('revisit', 'x') and payload_bytes > 0").count() == 3
    assert records.where("record_id = 'urn:page:6' and record_type = 'response'").first().payload_bytes == 300_000
    assert records.where("target_uri is null").count() == 1
    records.where("record_type = 'revisit'").explain()
    assert "Filter (" not in capfd.readouterr().out


def test_small_payloads_are_all_stored(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    assert {r.record_type for r in page_records(pages, min_revisit_bytes=3).collect()} == {"response"}
    assert page_records(pages.limit(0)).count() == 0


def test_reads_members_of_unstated_length(tmp_path):
    records = [f"WARC/1.0\r\nWARC-Type: {t}\r\nContent-Length: 3\r\n\r\nab{t[0]}\r\n\r\n" for t in ("warcinfo", "metadata", "resource")]
    path = os.path.join(tmp_path, "other.warc.gz")
    with open(path, "wb") as out:
        out.writelines(gzip.compress(r.encode()) for r in records)
    with fs.LocalFileSystem().open_input_file(path) as file:
        found = list(read_records(file, lambda values: values["record_type"] != "metadata"))
    assert [(r["record_type"], r["payload"]) for r in found] == [("warcinfo", b"abw"), ("resource", b"abr")]
    assert isinstance(pa.array([r["payload"] for r in found]), pa.BinaryArray)


@pytest.mark.parametrize("chunk", [64, 1 << 16])
def test_several_records_in_one_member_and_cut_files(tmp_path, monkeypatch, chunk):
    monkeypatch.setattr(warc, "CHUNK_BYTES", chunk)
    # Records made up for the test; their payloads hold line breaks and don't compress.
    payloads = [b"", b"\r\n\r\n", os.urandom(30_000), b"x" * 900_000, b"end"]
    records = [b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (i, len(p), p) for i, p in enumerate(payloads)]
    path = os.path.join(tmp_path, "one.warc.gz")

    def read(data, wanted=lambda values: True):
        with open(path, "wb") as out:
            out.write(data)
        with fs.LocalFileSystem().open_input_file(path) as file:
            return [r["payload"] for r in read_records(file, wanted)]

    whole = gzip.compress(b"".join(records))
    assert read(whole) == payloads
    assert read(gzip.compress(b"".join(records[:2])) + gzip.compress(b"".join(records[2:]))) == payloads
    assert read(whole, lambda values: values["record_id"] in "04") == [payloads[0], payloads[4]]
    assert read(b"") == []
    stated = b"".join(warc._member(record) for record in records)
    assert read(stated, lambda values: values["record_id"] in "24") == [payloads[2], payloads[4]]
    for data in (whole, stated):
        with pytest.raises(ValueError):
            read(data[: len(data) // 2])
    with pytest.raises(ValueError):
        read(gzip.compress(b"".join(records)[:-9]))
