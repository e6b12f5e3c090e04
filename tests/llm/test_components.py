"""Connected items, and pairs of near duplicates before sketches are joined to them. All links here are made up."""

import random

import pytest
from pyspark.sql import functions as F

from tenantmap.llm import components, near_duplicates


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_components_equal_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(components, "BROADCAST_BYTES", broadcast_bytes)
    rnd = random.Random(5)
    links = [(i + 1, i) for i in range(100, 130)] + [(rnd.randrange(60), rnd.randrange(60)) for _ in range(30)] + [(7, 7), (3, 2), (2, 3)]
    want = {x: x for a, b in links if a != b for x in (a, b)}
    for _ in want:
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r["id"], r["component"]) for r in got) == sorted(want.items())


def test_buckets_are_paired_without_sketches(spark):
    rows = [(bucket, doc, doc // 2 * 2, 10 - doc) for bucket in (1, 2, 3) for doc in range(6)]
    members = spark.createDataFrame(rows, "bucket long, doc long, component long, met long")
    sketches = spark.createDataFrame([(doc, [0] * 32) for doc in range(6)], "doc long, sketch array<long>")
    for pairs, n in ((near_duplicates._leaders(members), 5), (near_duplicates._stars(members), 4)):
        assert not any("sketch" in c for c in pairs.columns)
        found = near_duplicates._likely(pairs, sketches, 80)
        assert found.count() == n == found.where(F.col("a") < F.col("b")).select("a", "b").distinct().count()
