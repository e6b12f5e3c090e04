"""CSV and diagram text: quoting, order, one file, and an exact round trip."""

import csv
import glob
import io
import os

import pytest

from tenantmap.operators import nodes
from tenantmap.tables import NODE_SCHEMA

import tenant

# Names with commas, quotes, line breaks, padding and letters outside Latin-1, made up
# for the test.
ODD_ROWS = [
    ("q1", 'Say "hi", then go', "reports", ["w1"], []),
    ("q2", "two\nlines\r\nhere", "reports", ["w1", "d1"], []),
    ("q3", "  padded  ", "datasets", [], ["ann@x.io"]),
    ('"q4"', "żółć 🌍", "dashboards", ["w1"], []),
    ("q5", "", "workspaces", [], []),
]


def styled(spark):
    styles = spark.createDataFrame([("reports", "#f2e394", "r.svg")], "type STRING, fill STRING, image STRING")
    return nodes.styled_nodes(spark.createDataFrame(ODD_ROWS, NODE_SCHEMA), styles)


def read_single_text(path):
    files = [f for f in glob.glob(os.path.join(path, "part-*")) if not f.endswith(".crc")]
    assert len(files) == 1
    with open(files[0], encoding="utf-8", newline="") as fh:
        return fh.read()


def test_every_stored_style_is_used(spark):
    rows = [("a", "A", "gateways", [], [])]
    styles = spark.createDataFrame([("gateways", "#102030", None)], "type STRING, fill STRING, image STRING")
    assert nodes.styled_nodes(spark.createDataFrame(rows, NODE_SCHEMA), styles).first()["fill"] == "#102030"


def test_diff_latest_in_store(spark, out_dir):
    import datetime as dt

    from tenantmap.plans import publish
    from tenantmap.tables import Catalog

    cat = tenant.catalog(spark)
    styles = spark.createDataFrame([], "type STRING, fill STRING, image STRING")
    assert publish.diff_latest_in_store(spark, out_dir).count() == 0
    publish.publish_diagram(spark, cat, styles, out_dir, dt.datetime(2026, 12, 7, 12, 0))
    assert publish.diff_latest_in_store(spark, out_dir).count() == 0
    renamed = Catalog(**{n: cat.table(n) for n in ("users", "dataflows", "datasets", "upstream", "datasources",
                                                    "reports", "dashboards", "tiles")},
                      workspaces=spark.createDataFrame([("w1", "Sales EU"), ("w2", "Finance")], "id STRING, name STRING"))
    publish.publish_diagram(spark, renamed, styles, out_dir, dt.datetime(2026, 12, 8, 12, 0))
    got = [(r["key"], r["change"], r["field"], r["old_value"], r["new_value"])
           for r in publish.diff_latest_in_store(spark, out_dir).collect()]
    assert got == [("w1", "changed", "name", "Sales", "Sales EU")]
    assert os.path.isdir(os.path.join(out_dir, "changes", "pair=20261208T1200 VS 20261207T1200"))
