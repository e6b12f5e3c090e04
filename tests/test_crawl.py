"""Finishing a crawl against a made-up API, with stops on the way."""

import json
import os
from collections import Counter

import pytest

from tenantmap.plans import crawl
from tenantmap.sources import fetch
from tenantmap.tables import RESPONSES_SCHEMA
from test_fetch import fake_api


class Stopping:
    """A made-up API that notes every request in a folder and refuses all of them after ``most``."""

    def __init__(self, folder, most):
        self.folder, self.most = folder, most

    def __call__(self, path):
        if len(os.listdir(self.folder)) >= self.most:
            raise ConnectionError("stopped")
        name = path.replace("/", "|")
        with open(os.path.join(self.folder, f"{name} {len(os.listdir(self.folder))}"), "w"):
            pass
        if path == "groups":
            return 200, json.dumps({"value": [{"id": "w1", "name": "Sales"}, {"id": "w2", "name": "Ops"}]})
        return fake_api(path)


def requested(folder):
    return Counter(name.rsplit(" ", 1)[0].replace("|", "/") for name in os.listdir(folder))


def test_crawl_from_nothing_goes_on_after_stops(spark, out_dir):
    asked, record = os.path.join(out_dir, "asked"), os.path.join(out_dir, "crawl")
    os.makedirs(asked)
    nothing = spark.createDataFrame([], RESPONSES_SCHEMA)
    for most in (4, 13):
        with pytest.raises(crawl.CrawlStopped):
            crawl.finish_crawl(spark, nothing, fetch.ApiFetcher(Stopping(asked, most), 1), record, start=["groups"], batch_requests=4)
        assert len(os.listdir(asked)) == most
    rows = crawl.finish_crawl(spark, nothing, fetch.ApiFetcher(Stopping(asked, 1000), 2), record, start=["groups"], batch_requests=4).collect()
    assert set(requested(asked).values()) == {1}  # no stop makes a request go out twice
    assert {r["path"] for r in rows} == set(requested(asked)) and len(rows) == 1 + 2 * 5 + 2 * 4
    assert Counter(r["round"] for r in rows) == {1: 1, 2: 10, 3: 8}
    assert {(r["status"], r["n_records"]) for r in rows if r["path"].endswith("/reports")} == {(503, None)}
    # All of it again: everything has an answer.
    again = crawl.finish_crawl(spark, nothing, fetch.ApiFetcher(Stopping(asked, 0), 1), record, start=["groups"])
    assert again.count() == len(rows)


def test_recorded_pages_answer_a_stopped_crawl(spark, out_dir):
    body = lambda *ids: json.dumps({"value": [{"id": i} for i in ids]})
    at = lambda hour: __import__("datetime").datetime(2026, 12, 7, hour)
    landed = [(1, "groups", 200, at(1), body("w1")), (2, "groups/w1/datasets", 503, at(1), None), (3, "groups/w1/users", 200, at(1), body())]
    later = [(11, "groups/w1/datasets?$skip=0", 200, at(2), body("d1")), (12, "groups/w1/datasets?$skip=0", 200, at(3), body("d1", "d2")),
             (13, "groups/w1/datasets?$skip=0", 500, at(4), None), (14, "groups/w1/datasets?$skip=2", 500, at(2), None),
             (15, "groups/w1/datasets?$skip=2", 502, at(2), None), (16, "groups/w1/datasets/d2/datasources", 200, at(2), "{"),
             (17, "groups/w1/users", 200, at(2), body("u")), (18, "groups/w1/dashboards", 200, at(2), body())]
    rows = crawl.finish_crawl(spark, spark.createDataFrame(landed, RESPONSES_SCHEMA),
                              fetch.LandedFetcher(spark.createDataFrame(later, RESPONSES_SCHEMA)), out_dir)
    assert {tuple(r) for r in rows.collect()} == {
        ("groups/w1/datasets?$skip=0", 1, 12, 200, 2), ("groups/w1/datasets?$skip=2", 1, 15, 502, None),
        ("groups/w1/dashboards", 1, 18, 200, 0), ("groups/w1/dataflows", 1, None, None, None), ("groups/w1/reports", 1, None, None, None),
        ("groups/w1/datasets/d1/datasources", 2, None, None, None), ("groups/w1/datasets/d2/datasources", 2, 16, 200, None),
        ("groups/w1/datasets/upstreamdataflows", 2, None, None, None)}
    bodies = {r["request_id"]: r["body"] for r in crawl.crawl_answers(spark, out_dir).collect()}
    assert bodies == {12: body("d1", "d2"), 15: None, 16: "{", 18: body()}
