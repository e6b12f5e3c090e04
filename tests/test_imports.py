"""Importing CSV exports. All files here are made up for the tests, broken ones included."""

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from tenantmap.plans import publish
from tenantmap.sources import imports, store

HEADER = "id,name,type,parent"
FILES = [
    ("csv/eu/2026-10-01 06:15.csv", f'{HEADER}\r\n"""a""",Ann,users,\r\n"""b""","x, ""y""\nz",reports,w\r\n'),
    ("csv/us/2026-10-01 06:15.csv", f'parent,id,name,owner\nw," c ",,me\n,,nobody,\n,"""a""",Ann,\n'),
    ("csv/eu/2026-10-02 06:15.csv", "id,name\n"),
    ("csv/eu/2026-10-03 06:15.csv", f'{HEADER}\na,"never ends,users\n'),
    ("csv/eu/2026-02-30 06:15.csv", f"{HEADER}\na,b,c,d\n"),
    ("csv/eu/2026-10-01 06:15 copy.csv", f"{HEADER}\na,b,c,d\n"),
    ("csv/eu/2026-10-04 06:15.csv", ""),
    ("csv/eu/2026-10-05 06:15.csv", "Id,name\na,b\n"),
    ("csv/notes.txt", None),
]


def files(spark, rows=FILES):
    return spark.createDataFrame(rows, "path string, content string")


def stored(df):
    return {(r["snapshot_ts"].day, r["id"], r["name"], r["type"], r["parent"], r["relatives"]) for r in df.collect()}


@pytest.mark.parametrize("text", ['a,b\n1,2\n', 'a\r\n"x\r\n""y"",",\r\n', ',\n\n"",', 'a"b,c""\n" d "\n', 'x', '"only"'])
def test_records_are_those_of_the_csv_module(text):
    want = [r or [""] for r in csv.reader(io.StringIO(text, newline=""))]
    assert list(imports.records(text)) == want


def test_a_lone_carriage_return_is_text():
    assert list(imports.records("a\rb,c\r\nd\r")) == [["a\rb", "c"], ["d\r"]]


def test_files_of_one_minute_are_one_export(spark, out_dir):
    rows = imports.import_exports(spark, files(spark), out_dir)
    assert stored(rows) == {(1, "a", "Ann", "users", None, None), (1, "a", "Ann", None, None, None),
                            (1, "b", 'x, "y"\nz', "reports", "w", None), (1, " c ", None, None, "w", None)}
    markers = {r["stamp"]: r["n_rows"] for r in store.list_markers(spark, out_dir).collect()}
    assert markers == {"20261001T0615": 4, "20261002T0615": 0}
    reasons = {r["path"].rsplit("/", 1)[-1]: r["reason"] for r in imports.rejected_files(spark, out_dir).collect()}
    assert reasons == {"2026-10-03 06:15.csv": imports.UNCLOSED_QUOTE, "2026-02-30 06:15.csv": imports.NO_EXPORT_NAME,
                       "2026-10-01 06:15 copy.csv": imports.NO_EXPORT_NAME, "2026-10-04 06:15.csv": imports.NO_ID_COLUMN,
                       "2026-10-05 06:15.csv": imports.NO_ID_COLUMN, "notes.txt": imports.NO_EXPORT_NAME}


def test_a_later_import_replaces_an_export_and_the_newest_two_compare(spark, out_dir):
    imports.import_exports(spark, files(spark), out_dir)
    # The second export is empty, so every node of the first is gone.
    gone = publish.diff_latest_in_store(spark, out_dir).collect()
    assert {(r["key"], r["change"]) for r in gone} == {("a", "removed"), ("b", "removed"), (" c ", "removed")}
    imports.import_exports(spark, files(spark, [("2026-10-02 06:15.csv", "id,name\nb,new\n"), ("2026-10-01 06:15.csv", "id,name\nb,old\n")]), out_dir)
    now = publish.diff_latest_in_store(spark, out_dir).collect()
    assert [(r["key"], r["change"], r["field"], r["old_value"], r["new_value"]) for r in now] == [("b", "changed", "name", "old", "new")]
    # An emptied export has no rows either.
    imports.import_exports(spark, files(spark, [("2026-10-02 06:15.csv", "id\n")]), out_dir)
    assert [(r["key"], r["change"]) for r in publish.diff_latest_in_store(spark, out_dir).collect()] == [("b", "removed")]


def test_an_imported_export_stands_beside_a_published_one(spark, out_dir):
    imports.import_exports(spark, files(spark, [("2026-10-01 06:15.csv", "id,name\na,old\n")]), out_dir)
    rows = spark.createDataFrame([("a", "new", "users", None, None, None, None)], ", ".join(f"{c} string" for c in store.NODE_FIELDS))
    store.write_export(spark, rows, out_dir, dt.datetime(2026, 10, 2, 6, 15, tzinfo=dt.timezone.utc))
    fields = {r["field"] for r in publish.diff_latest_in_store(spark, out_dir).collect()}
    assert fields == {"name", "type"}


def test_columns_count_by_header(spark):
    rows = [("1/2026-10-01 06:15.csv", "id,name,id\na,,\n"), ("2/2026-10-01 06:15.csv", "name ,id\n"),
            ("2026-10-02 06:15.csv", "name,id,\n"), ("2026-10-03 06:15.csv", "id,name\n"), ("2026-10-04 06:15.csv", 'id,"a,b"\n')]
    got = sorted((r["old_ts"].day, r["new_ts"].day, r["column_name"], r["change"]) for r in imports.column_changes(files(spark, rows)).collect())
    assert got == [(1, 2, "name ", "removed"), (3, 4, "a,b", "added"), (3, 4, "name", "removed")]


def test_a_folder_of_files_is_read_whole(spark, out_dir):
    os.makedirs(os.path.join(out_dir, "eu"))
    name = os.path.join(out_dir, "eu", "2026-10-01 06+15.csv")
    with open(name, "w", encoding="utf-8", newline="") as f:
        f.write("id\r\né\r\n")
    found = imports.files_below(spark, out_dir).select(F.regexp_extract("path", "[^/]*$", 0).alias("name"), "content").collect()
    assert [tuple(r) for r in found] == [("2026-10-01 06+15.csv", "id\r\né\r\n")]
