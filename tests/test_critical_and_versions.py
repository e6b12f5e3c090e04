"""Single points of failure and lineage at past times, against brute force on random rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tenantmap.operators import critical, versions
from tenantmap.tables import CATALOG_SCHEMAS, SNAPSHOTS_SCHEMA, Catalog

UTC = dt.timezone.utc


def reachable(links, without):
    """Vertices that some connection reaches when one vertex is taken out."""
    seen = {a for a, _ in links if a[0] == "datasources"} - {without}
    todo = list(seen)
    while todo:
        at = todo.pop()
        for a, b in links:
            if a == at and b != without and b not in seen:
                seen.add(b)
                todo.append(b)
    return seen


def test_critical_objects_are_those_whose_removal_cuts_a_target_off(spark):
    rnd = random.Random(5)
    pick = lambda name, n: rnd.choice([f"{name}{i}" for i in range(n)] + [None])
    rows = {name: [] for name in CATALOG_SCHEMAS}
    links = set()
    # The same ids appear in several types, and some links are repeated or incomplete.
    for _ in range(14):
        kind, owner, at = rnd.choice(["dataflows", "datasets"]), pick("x", 7), rnd.choice(['{"s":1}', '{"s":2}', '{ "s" : 1 }', None])
        rows["datasources"].append(("w", kind, owner, "Sql", at))
        if owner and at:
            links.add((("datasources", at.replace(" ", "")), (kind, owner)))
        flow, dataset = pick("x", 7), pick("x", 7)
        rows["upstream"].append(("w", dataset, flow, "w"))
        links.add((("dataflows", flow), ("datasets", dataset)))
        report, dataset = pick("r", 9), pick("x", 7)
        rows["reports"].append(("w", report, "Report", dataset))
        links.add((("datasets", dataset), ("reports", report)))
        board, report, dataset = pick("r", 6), pick("r", 9), pick("x", 7)
        rows["tiles"].append(("w", board, report, dataset))
        links |= {(("reports", report), ("dashboards", board)), (("datasets", dataset), ("dashboards", board))}
    links = {(a, b) for a, b in links if a[1] and b[1]}
    targets = {v for v in reachable(links, None) if v[0] in ("reports", "dashboards")}
    expected = {(*t, *o) for o in {v for link in links for v in link} for t in targets - {o} if t not in reachable(links, o)}
    cat = Catalog(**{name: spark.createDataFrame(2 * rows[name], CATALOG_SCHEMAS[name]) for name in rows})
    found = [tuple(r) for r in critical.critical_sources(cat).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 5


def test_links_at_past_times_match_a_scan_of_all_exports(spark):
    rnd = random.Random(3)
    start = dt.datetime(2026, 1, 1, 6, 0, tzinfo=UTC)
    exports, rows = {}, []
    for day in sorted(rnd.sample(range(90), 30)):
        ts, links = start + dt.timedelta(days=day), set()
        for node in ("a", "b", "c"):
            parents, relatives = (rnd.sample(["p", "q", ""], rnd.randint(0, 3)) for _ in range(2))
            rows += rnd.randint(1, 2) * [(ts, ts, f'"{node}"', "Node", "reports", ",".join(parents), ",".join(relatives), None, None)]
            links |= {(p, node, "parent") for p in parents if p} | {(node, r, "relative") for r in relatives if r}
        exports[ts] = links
    times = [start + dt.timedelta(days=d, hours=h) for d, h in ((-1, 0), (5, 1), (40, 0), (41, 3), (200, 0))] + [min(exports)]
    order, expected = sorted(exports), set()
    for t in times:
        at = max((i for i, ts in enumerate(order) if ts <= t), default=None)
        for link in exports[order[at]] if at is not None else ():
            first, last = at, at
            while first and link in exports[order[first - 1]]:
                first -= 1
            while last < len(order) and link in exports[order[last]]:
                last += 1
            expected.add((t, *link, order[first], order[last] if last < len(order) else None))
    rnd.shuffle(rows)
    snapshots = spark.createDataFrame(rows, SNAPSHOTS_SCHEMA)
    seconds = lambda c: F.unix_seconds(c).alias(c)
    found = (versions.lineage_as_of(snapshots, times + times[:2])
             .select(seconds("as_of"), "src", "dst", "kind", seconds("valid_from"), seconds("valid_to")).collect())
    unix = lambda v: int(v.timestamp()) if isinstance(v, dt.datetime) else v
    assert sorted(map(str, map(tuple, found))) == sorted(str(tuple(map(unix, row))) for row in expected)
    assert versions.lineage_as_of(snapshots, []).count() == 0
