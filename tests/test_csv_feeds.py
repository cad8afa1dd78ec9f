"""Feeds from CSV files: difficult text, and files that can't be read. All rows are made up."""

import csv
import datetime
import gzip
import os

import pytest

from panelmill.plans import feeds
from panelmill.sources.sinks import scan_csv, write_csv

HEADER = ["FREQ", "REF_AREA", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "TITLE_TS"]
TEXTS = [
    "a,b", 'say "x"', '"', '""', "back\\slash", '\\"', "a\\", "line\nbreak", "\n", "cr\r\nlf", "\rx", " lead", "trail ", "\t", " ", "NA", "null",
    "NaN", "\\N", "#c", "é", "日本", " ", '",\n"', "﻿z", "'",
]


def write_lines(path, rows, **options):
    with open(path, "w", newline="", encoding=options.pop("encoding", "utf-8")) as file:
        csv.writer(file, **options).writerows([HEADER, *rows])


def test_text_survives(spark, tmp_path):
    table = spark.createDataFrame([(str(k), text) for k, text in enumerate(TEXTS)] + [("none", None)], "k string, text string")
    write_csv(table, f"{tmp_path}/t", bom=True)
    assert set(map(tuple, scan_csv(spark, f"{tmp_path}/t").collect())) == set(map(tuple, table.collect()))


def test_packed_tables_take_little_disk(spark, tmp_path):
    table = spark.range(20_000).selectExpr("'Q' as freq", "concat('area ', id % 50) as area", "'a long title\nof a series' as title", "cast(id as string) as k")
    size = {}
    for packed in (False, True):
        path = write_csv(table, f"{tmp_path}/{packed}", packed=packed)
        size[packed] = sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path))
        assert scan_csv(spark, path).exceptAll(table).isEmpty() and scan_csv(spark, path).count() == 20_000
    assert size[True] < size[False] / 5


@pytest.mark.parametrize("options", [{"lineterminator": "\n"}, {"lineterminator": "\r\n", "encoding": "utf-8-sig"}, {"lineterminator": "\n", "quoting": csv.QUOTE_ALL}])
def test_feeds_as_others_write_them(spark, tmp_path, options):
    write_lines(f"{tmp_path}/central_bank_policy_rate.csv", [["M", text, "2000-01", "1", "A", text] for text in TEXTS], **options)
    found = {(row.area, row.title, row.series_key) for row in feeds.ingest_csv_feeds(spark, str(tmp_path)).collect()}
    # Where lines end in CR LF, that line break is read as LF within a value too.
    kept = [text.replace("\r\n", "\n") if options["lineterminator"] == "\r\n" else text for text in TEXTS]
    assert found == {(text, text, f"M.{text}") for text in kept}


def test_values_and_periods(spark, tmp_path):
    day = datetime.date
    cases = [
        ("2001", " 1.5 ", day(2001, 1, 1), 1.5), ("2001-Q4", "-.5", day(2001, 10, 1), -0.5), ("2001-02", "1e3", day(2001, 2, 1), 1000.0),
        ("2001-02-28", "NaN", day(2001, 2, 28), None), ("2001-02-30", "", None, None), ("2001-13", "1e999", None, None),
        ("2001-Q5", "n/a", None, None), ("2001\n", "Infinity", None, None), ("", "0", None, 0.0),
    ]
    write_lines(f"{tmp_path}/credit_gap.csv", [["Q", "", period, value, "", "t"] for period, value, *_ in cases] * 2)
    rows = feeds.ingest_csv_feeds(spark, str(tmp_path)).collect()
    assert sorted((row.period or "", row.period_start, row.value) for row in rows) == sorted([(p, d, v) for p, _, d, v in cases] * 2)
    assert {(row.feed, row.area, row.status, row.series_key) for row in rows} == {("credit_gap", None, None, "Q.")}


def test_broken_files_add_no_rows(spark, tmp_path):
    rows = [["Q", "XA", "2001-Q1", str(k), "A", f"title {k}"] for k in range(200_000)]
    write_lines(f"{tmp_path}/credit_gap.csv", rows[:3])
    write_lines(f"{tmp_path}/plain", rows)
    os.mkdir(f"{tmp_path}/total_credit.csv")
    with open(f"{tmp_path}/plain", "rb") as whole, open(f"{tmp_path}/total_credit.csv/cut.csv.gz", "wb") as cut:
        packed = gzip.compress(whole.read())
        cut.write(packed[: len(packed) // 2])
    open(f"{tmp_path}/debt_service_ratio.csv", "w").close()
    write_lines(f"{tmp_path}/residential_property_price.csv", [])
    with open(f"{tmp_path}/commercial_property_price.csv", "wb") as noise:
        noise.write(bytes(range(256)) * 20)
    with open(f"{tmp_path}/effective_exchange_rate.csv", "w") as page:
        page.write("<html>\n<body>Not found, try later</body>\n</html>\n")
    found = feeds.ingest_csv_feeds(spark, str(tmp_path)).collect()
    assert sorted((row.feed, row.value) for row in found) == [("credit_gap", 0.0), ("credit_gap", 1.0), ("credit_gap", 2.0)]
    os.mkdir(f"{tmp_path}/nothing")
    with pytest.raises(ValueError, match="no feed"):
        feeds.ingest_csv_feeds(spark, f"{tmp_path}/nothing")
