"""The node table on a hand-made tenant, and its invariance to input order."""

from pyspark.sql import functions as F

import tenant
from tenantmap.operators import graph, nodes


def node_set(df):
    return {(r["type"], r["id"], r["name"], tuple(r["parent"]), tuple(r["relatives"])) for r in df.collect()}


def test_golden_tenant(spark):
    result = nodes.build_nodes(tenant.catalog(spark))
    assert result.count() == 17
    assert node_set(result) == tenant.EXPECTED_NODES


def test_workspace_selection(spark):
    cat = tenant.catalog(spark)
    only_finance = node_set(nodes.build_nodes(cat, ["Finance"]))
    assert ("workspaces", "w2", "Finance", (), ("Admin:ann@x.io", "Member:bo@x.io")) in only_finance
    assert not any(n[1] == "w1" for n in only_finance)
    assert nodes.build_nodes(cat, ["No such workspace"]).count() == 0
    assert nodes.build_nodes(cat, ["No such workspace"]).columns == list(nodes.NODE_COLUMNS)


def test_order_and_partitioning_do_not_matter(spark):
    cat = tenant.catalog(spark)
    shuffled = cat.replace(**{name: cat.table(name).repartition(3).orderBy(F.rand(7))
                              for name in ("users", "tiles", "upstream", "datasources")})
    assert node_set(nodes.build_nodes(shuffled)) == tenant.EXPECTED_NODES


def test_edges_and_resolution(spark):
    n = nodes.build_nodes(tenant.catalog(spark))
    edges = graph.resolved_edges(n).collect()
    assert len(edges) == 26
    assert sum(1 for e in edges if e["kind"] == "parent") == 18
    unresolved = {(e["src"], e["dst"]) for e in edges if not e["resolved"]}
    assert unresolved == {("d1", "ann@x.io"), ("d2", "ann@x.io")}


def test_styles_are_bounded_and_broadcast(spark):
    styles = spark.createDataFrame(
        [("users", "#fff", "u.svg"), ("users", "#000", "v.svg"), ("unknown", "#111", None)],
        "type STRING, fill STRING, image STRING")
    styled = nodes.styled_nodes(nodes.build_nodes(tenant.catalog(spark)), styles)
    rows = styled.collect()
    assert len(rows) == 17
    users = {r["fill"] for r in rows if r["type"] == "users"}
    assert users == {"#000"}
    assert all(r["fill"] is None for r in rows if r["type"] != "users")
    assert "BroadcastHashJoin" in styled._jdf.queryExecution().executedPlan().toString()


def test_node_plan_has_no_python_or_cartesian_step(spark):
    plan = nodes.build_nodes(tenant.catalog(spark))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
