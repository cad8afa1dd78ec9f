"""Archives written, damaged on purpose and read back."""

import glob
import gzip
import hashlib
import os

from panelmill.llm import web_archives


def pages(spark):
    long = "<p>héllo</p>" * 20
    rows = [(5, "http://a.example/ b", long), (2, None, long), (9, "http://c.example", long), (3, "u", None), (4, "u", ""), (7, "u", "short"),
            (8, "u", "short"), (10, "u", "quotes WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" + "x" * 90)]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, first_id string"), rows


def test_round_trip(spark, scratch):
    table, rows = pages(spark)
    path = os.path.join(scratch, "warc")
    web_archives.write_archive(table, path)
    found = {row.record_id: row for row in web_archives.read_archive(spark, path).collect()}
    assert len(found) == len(rows) and all(row.problem is None for row in found.values())
    for page_id, _, html in rows:
        row, payload = found[f"<urn:page:{page_id}>"], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "<urn:page:2>") if page_id in (5, 9) else ("response", None))
    web_archives.write_archive(table.limit(0), path + "-empty")
    assert web_archives.read_archive(spark, path + "-empty").isEmpty()


def archive_bytes(spark, scratch):
    path = os.path.join(scratch, "warc")
    web_archives.write_archive(pages(spark)[0].coalesce(1), path)
    return b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{path}/part-*")))


def test_damage_costs_only_the_records_it_hits(spark, scratch):
    data = archive_bytes(spark, scratch)
    whole = list(web_archives.salvage_records(data))
    assert sum(length for _, length, *_ in whole) == len(data)
    for k, (at, length, *_) in enumerate(whole):
        for damaged in (data[: at + 3] + b"#" + data[at + 4 :], data[: at + length // 2] + data[at + length // 2 + 1 :]):
            found = list(web_archives.salvage_records(damaged))
            good = {row[3] for row in found if row[2] is None}
            assert good >= {row[3] for n, row in enumerate(whole) if n != k}
            assert sum(length for _, length, *_ in found) == len(damaged)


def test_damaged_gzip_members(spark, scratch):
    data = archive_bytes(spark, scratch)
    members = [gzip.compress(data[at : at + length]) for at, length, *_ in web_archives.salvage_records(data)]
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 0xFF
    found = list(web_archives.salvage_members(b"".join([members[0], bytes(broken), *members[2:]])))
    assert sum(row[2] is None for row in found) == len(members) - 1
    assert [(row[0], row[1]) for row in found if row[2]] == [(len(members[0]), len(broken))]
