"""A small hand-made tenant (all values invented for the tests) with its edge cases:
a member in two workspaces, an app identity, an inactive workspace, a dataset fed only
from another workspace, a dataset without owner, a paginated report, repeated and
id-less tiles, and one connection used by two workspaces."""

from tenantmap.tables import CATALOG_SCHEMAS, Catalog

ROWS = {
    "workspaces": [("w1", "Sales"), ("w2", "Finance"), ("w3", "Idle")],
    "users": [("w1", "ann@x.io", "Admin", "Ann"), ("w1", "app-1", "Viewer", "Bot"),
              ("w2", "ann@x.io", "Admin", "Ann"), ("w2", "bo@x.io", "Member", "Bożena"),
              ("w3", None, "Admin", "System")],
    "dataflows": [("w1", "f1", "Load"), ("w2", "f2", "Ledger")],
    "datasets": [("w1", "d1", "Orders", "ann@x.io"), ("w1", "d2", "Plain", "ann@x.io"),
                 ("w1", "d3", "Ownerless", None)],
    "upstream": [("w1", "d1", "f1", "w1"), ("w1", "d1", "f2", "w2"), ("w1", "d3", "f2", "w2")],
    "datasources": [("w1", "dataflows", "f1", "Sql", '{"server":"a"}'),
                    ("w2", "dataflows", "f2", "Sql", '{ "server" : "a" }'),
                    ("w1", "datasets", "d1", "Web", '{"url":"u"}'),
                    ("w1", "datasets", "d2", "Web", '{"url":"u"}')],
    "reports": [("w1", "r1", "Weekly", "d1"), ("w1", "r2", "Paginated", None), ("w3", "r9", "Usage", "d9")],
    "dashboards": [("w1", "b1", "Main"), ("w1", "b2", "Empty"), ("w1", "b3", "Ask")],
    "tiles": [("w1", "b1", "r1", "d1"), ("w1", "b1", "r1", "d1"), ("w1", "b1", None, "d2"),
              ("w1", "b3", None, "d2")],
}

# type, id, name, parent, relatives of the expected node table.
EXPECTED_NODES = {
    ("dashboards", "b1", "Main", ("r1", "d1", "d2"), ()),
    ("dashboards", "b2", "Empty", ("w1",), ()),
    ("dashboards", "b3", "Ask", ("d2",), ()),
    ("dataflows", "f1", "Load", ("w1",), ()),
    ("dataflows", "f2", "Ledger", ("w2",), ()),
    ("dataflows_datasources", '{"server":"a"}', "Sql", ("f1",), ()),
    ("dataflows_datasources", '{"server":"a"}', "Sql", ("f2",), ()),
    ("datasets", "d1", "Orders", ("w1", "w2"), ("ann@x.io", "f1", "f2")),
    ("datasets", "d2", "Plain", ("w1",), ("ann@x.io",)),
    ("datasets", "d3", "Ownerless", ("w2",), ("f2",)),
    ("datasets_datasources", '{"url":"u"}', "Web", ("d1", "d2"), ()),
    ("reports", "r1", "Weekly", ("w1", "d1"), ()),
    ("reports", "r2", "Paginated", ("w1",), ()),
    ("users", "Admin:ann@x.io", "Ann", (), ()),
    ("users", "Member:bo@x.io", "Bożena", (), ()),
    ("workspaces", "w1", "Sales", (), ("Admin:ann@x.io",)),
    ("workspaces", "w2", "Finance", (), ("Admin:ann@x.io", "Member:bo@x.io")),
}


def catalog(spark) -> Catalog:
    return Catalog(**{name: spark.createDataFrame(ROWS[name], CATALOG_SCHEMAS[name]) for name in ROWS})
