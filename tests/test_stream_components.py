"""Connected groups kept by a stream equal those found from scratch, after every export."""

import datetime as dt
import os
import random

from tenantmap.sources import store
from tenantmap.streaming import components
from tenantmap.tables import SNAPSHOTS_SCHEMA


def groups(rows):
    """Smallest vertex and size of each group, by merging sets."""
    sets = []
    for _, _, node, _, _, parent, relatives, _, _ in rows:
        for other in [o for o in f"{parent or ''},{relatives or ''}".split(",") if o] + [node]:
            touched = [s for s in sets if other in s or node in s]
            sets = [s for s in sets if s not in touched] + [set().union({node, other}, *touched)]
    return sorted((min(s), len(s)) for s in sets)


def random_export(rnd, ts):
    ids = [f"n{i}" for i in range(16)]
    pick = lambda: ",".join(rnd.sample(ids + ["outside", ""], rnd.choice([0, 0, 1, 1, 2]))) or None
    return [(ts, ts, i, "Node", "reports", pick(), pick() if rnd.random() < 0.2 else None, None, None) for i in rnd.sample(ids, 12)]


def test_groups_follow_late_and_repeated_exports(spark, out_dir):
    rnd, start = random.Random(8), dt.datetime(2026, 1, 1, 6)
    landing, out, checkpoint = (os.path.join(out_dir, n) for n in ("landing", "out", "checkpoint"))
    assert components.read_components(spark, out).count() == 0
    exports = {}
    # Days in landing order: together, one that follows, a late one, and one that lands again with other rows.
    for wave in ([3, 5], [6], [4], [5]):
        for day in wave:
            ts = start + dt.timedelta(days=day)
            # The export of day 6 repeats most of day 5, so that some groups stay and some change.
            base = exports.get(ts - dt.timedelta(days=1)) if day == 6 else None
            exports[ts] = [(ts, ts, *r[2:]) for r in base[:-2]] if base else random_export(rnd, ts)
            store.write_export(spark, spark.createDataFrame(exports[ts], SNAPSHOTS_SCHEMA), landing, ts)
        components.stream_components(spark, landing, out, checkpoint).awaitTermination()
        found = {ts: [] for ts in exports}
        for r in components.read_components(spark, out).collect():
            found[r["snapshot_ts"]].append((r["component_id"], r["size"]))
        assert {ts: sorted(g) for ts, g in found.items()} == {ts: groups(rows) for ts, rows in exports.items()}


def test_start_from_the_closest_export_that_is_not_new():
    stored = [(1, "a", 0), (3, "c", 0), (5, "e", 1)]
    assert components.neighbours([(4, "d"), (5, "e")], stored) == [(4, "c", 0), (5, "c", 0)]
    assert components.neighbours([(0, "z")], stored) == [(0, "a", 0)]
    assert components.neighbours([(1, "a")], stored[:1]) == []
