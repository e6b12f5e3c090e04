"""Graph analyses against brute-force versions on small node tables."""

import random

from tenantmap.operators import graph, migration, reach
from tenantmap.tables import CATALOG_SCHEMAS, NODE_SCHEMA, Catalog


def nodes_frame(spark, rows):
    return spark.createDataFrame(rows, NODE_SCHEMA)


def random_nodes(seed, n=14):
    rnd = random.Random(seed)
    ids = [f"n{i:02d}" for i in range(n)]
    rows = []
    for i in ids:
        parent = sorted(set(rnd.sample(ids + ["ext1", "ext2"], rnd.randint(0, 2))))
        relatives = sorted(set(rnd.sample(ids + ["mail@x"], rnd.randint(0, 1))))
        rows.append((i, i.upper(), "datasets", parent, relatives))
    return rows


def brute_components(rows):
    adj = {}
    for i, _, _, parent, relatives in rows:
        adj.setdefault(i, set())
        for o in parent + relatives:
            adj.setdefault(o, set())
            if o != i:
                adj[i].add(o)
                adj[o].add(i)
    out = {}
    for v in adj:
        if v in out:
            continue
        seen, stack = {v}, [v]
        while stack:
            for w in adj[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        for w in seen:
            out[w] = (min(seen), len(seen))
    return out


def brute_depth(rows):
    preds = {}
    for i, _, _, parent, _ in rows:
        preds.setdefault(i, set())
        for p in parent:
            preds.setdefault(p, set())
            preds[i].add(p)
    memo = {}

    def depth(v, path):
        if v in path:
            return None
        if v in memo:
            return memo[v]
        ds = [depth(p, path | {v}) for p in preds[v]]
        memo[v] = None if any(d is None for d in ds) else (max(ds) + 1 if ds else 0)
        return memo[v]

    return {v: depth(v, frozenset()) for v in preds}


def test_components_match_brute_force(spark):
    for seed in (1, 2):
        rows = random_nodes(seed)
        got = {r["node_id"]: (r["component_id"], r["size"])
               for r in graph.lineage_components(nodes_frame(spark, rows)).collect()}
        assert got == brute_components(rows)


def test_ids_are_stored_three_times_however_long_a_chain_is(spark, monkeypatch):
    kept, keep = [], reach.stored
    monkeypatch.setattr(reach, "stored", lambda df: kept.append(df.columns) or keep(df))
    rows = [(f"n{i:03d}", "N", "datasets", [f"n{i - 1:03d}"] if i else [], []) for i in range(200)]
    found = {(r["component_id"], r["size"]) for r in graph.lineage_components(nodes_frame(spark, rows)).collect()}
    assert found == {("n000", 200)}
    assert len(kept) > 6 and sum("v" in columns for columns in kept) == 3


def test_depth_matches_brute_force_with_cycles(spark):
    rows = random_nodes(4) + [("c1", "C1", "datasets", ["c2"], []), ("c2", "C2", "datasets", ["c1"], []),
                              ("c3", "C3", "reports", ["c2"], []), ("s", "S", "reports", ["s"], [])]
    got = {r["node_id"]: r["depth"] for r in graph.lineage_depth(nodes_frame(spark, rows)).collect()}
    assert got == brute_depth(rows)
    assert got["c3"] is None and got["s"] is None


def test_top_degree_ranks_by_degree_then_id(spark):
    rows = [("a", "A", "reports", ["w"], []), ("b", "B", "reports", ["w"], ["a"]), ("w", "W", "workspaces", [], [])]
    got = [(r["rank"], r["node_id"], r["degree"]) for r in graph.top_degree_nodes(nodes_frame(spark, rows)).collect()]
    assert sorted(got) == [(1, "a", 2), (2, "b", 2), (3, "w", 2)]


def reached(links, start):
    """Vertices at the end of at least one link from ``start`` on."""
    seen, todo = set(), [start]
    while todo:
        at = todo.pop()
        new = {b for a, b in links if a == at} - seen
        seen |= new
        todo += new
    return seen


def test_cycles_match_brute_force(spark):
    sizes = set()
    for seed in (0, 40):
        rows = random_nodes(seed, 12) + [("s", "S", "reports", ["s"], []), ("t", "T", "reports", ["s"], [])]
        links = {(p, r[0]) for r in rows for p in r[3]}
        after = {v: reached(links, v) for link in links for v in link}
        groups = {v: {w for w in after[v] if v in after[w]} for v in after}
        expected = {(min(g), v, len(g)) for v, g in groups.items() if g}
        assert {tuple(r) for r in graph.lineage_cycles(nodes_frame(spark, rows)).collect()} == expected
        sizes |= {e[2] for e in expected}
    assert sizes == {1, 2, 3, 4, 5}


def test_links_outside_cycles_are_dropped_first(spark):
    links = [("a", "b"), ("b", "a"), ("w", "a")] + [(p, f"{p}{i}") for p in "abw" for i in range(4)]
    left = reach._between_links(spark.createDataFrame(links + links, "src string, dst string"))
    assert sorted(map(tuple, left.collect())) == [("a", "b"), ("b", "a")]


def test_migration_waves_put_needed_workspaces_first(spark):
    rows = {name: [] for name in CATALOG_SCHEMAS}
    # c and d need each other through e; b needs c; a needs b and nobody; f stands alone; x has no row.
    rows["workspaces"] = [(w, "Same name") for w in "abcdeff"]
    rows["datasets"] = [(w, f"set-{w}", "Set", None) for w in "abcdefx"]
    rows["dataflows"] = [("e", "flow-e", "Flow")]
    rows["reports"] = [("a", "report-a", "R", "set-b"), ("b", "report-b", "R", "set-c"), ("d", "report-d", "R", "set-c"),
                       ("f", "report-f", "R", "set-x"), ("f", "report-g", "R", "gone"), ("x", "report-x", "R", "set-f"), ("a", "own", "R", "set-a")]
    rows["upstream"] = [("c", "set-c", "flow-e", "wrong"), ("f", "set-f", None, "a")]
    rows["tiles"] = [("e", "board", "report-d", None), ("e", "board", "report-d", None), ("f", "board-f", None, None)]
    cat = Catalog(**{name: spark.createDataFrame(rows[name], CATALOG_SCHEMAS[name]) for name in rows})
    found = sorted(tuple(r) for r in migration.migration_waves(cat).collect())
    assert found == [("a", "a", 1, 3), ("b", "b", 1, 2), ("c", "c", 3, 1), ("d", "c", 3, 1), ("e", "c", 3, 1), ("f", "f", 1, 1)]
