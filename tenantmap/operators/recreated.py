"""Objects that were published again under a new id, found among removed and added nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantmap.operators.history import compared_ids
from tenantmap.session import materialize

# Types whose ids the service issues. Ids of users and connections are made of their own values.
PUBLISHED = ("workspaces", "dataflows", "datasets", "reports", "dashboards")
PAIR = ["old_ts", "new_ts"]
# What agreement adds to the score; type and name always agree.
NAME_SCORE, PARENT_SCORE, RELATIVES_SCORE = 0.5, 0.3, 0.2


def _ids(column: str) -> Column:
    return F.array_sort(F.array_distinct(F.filter(F.split(F.coalesce(column, F.lit("")), ","), lambda x: x != "")))


def _with_new_ids(gone: DataFrame, matched: DataFrame) -> DataFrame:
    """Removed nodes whose lists name matched objects by their new ids."""
    tag = lambda c: F.transform(c, lambda x: F.struct(F.lit(c).alias("list"), x.alias("old_id")))
    listed = gone.select(*PAIR, "id", F.explode(F.concat(tag("parents"), tag("relatives"))).alias("e")).select(*PAIR, "id", "e.*")
    now = F.coalesce("new_id", "old_id")
    lists = (listed.join(matched, [*PAIR, "old_id"], "left").groupBy(*PAIR, "id")
             .agg(*[F.array_sort(F.collect_set(F.when(F.col("list") == c, now))).alias(c) for c in ("parents", "relatives")]))
    none = F.array().cast("array<string>")
    return (gone.drop("parents", "relatives").join(lists, [*PAIR, "id"], "left")
            .withColumns({c: F.coalesce(c, none) for c in ("parents", "relatives")}))


def _sure_matches(gone: DataFrame, come: DataFrame) -> DataFrame:
    """``old_id, new_id`` of nodes that are alone on their side with what they have in common.

    Each node is counted under its name with both lists, with either, and with none, which
    takes one aggregation and no pairs. If a node has several partners that way, the one
    with more in common counts, and both must prefer each other.
    """
    level = lambda n, *lists: F.struct(F.lit(n).alias("level"), *[
        (F.col(c) if c in lists else F.lit(None).cast("array<string>")).alias(c) for c in ("parents", "relatives")])
    levels = F.array(level(1, "parents", "relatives"), level(2, "parents"), level(3, "relatives"), level(4))
    # An empty list of relatives says nothing, so it is no reason of its own.
    levels = F.filter(levels, lambda x: (x["level"] != 3) | (F.size("relatives") > 0))
    sides = gone.withColumn("gone", F.lit(True)).unionByName(come.withColumn("gone", F.lit(False)))
    old, new = F.when(F.col("gone"), F.col("id")), F.when(~F.col("gone"), F.col("id"))
    pairs = materialize(sides.select(*PAIR, "type", "name", "id", "gone", F.explode(levels).alias("l"))
                        .groupBy(*PAIR, "type", "name", "l")
                        .agg(F.count(old).alias("olds"), F.count(new).alias("news"), F.min(old).alias("old_id"), F.min(new).alias("new_id"))
                        .where("olds = 1 and news = 1").select(*PAIR, "old_id", "new_id", "l.level"))
    best_new = pairs.groupBy(*PAIR, "old_id").agg(F.min_by("new_id", "level").alias("new_id"))
    best_old = pairs.groupBy(*PAIR, "new_id").agg(F.min_by("old_id", "level").alias("old_id"))
    return best_new.join(best_old, [*PAIR, "old_id", "new_id"]).select(*PAIR, "old_id", "new_id")


def recreated_objects(snapshots: DataFrame) -> DataFrame:
    """Removed and added nodes of consecutive exports that are one object under a new id.

    Columns ``old_ts, new_ts, type, name, old_id, new_id, same_parents, same_relatives, score``.
    Both nodes have the same type and name. They match if no other removed and no other added
    node shares what they have in common, so lookalikes that can't be told apart stay
    unmatched, and no node is used twice. The score is 0.5, plus 0.3 if the parents agree and
    0.2 if the relatives do. Objects published again together are followed: lists are compared
    with the new ids of what is matched already, until nothing new is found.
    """
    row = F.coalesce("o", "n")
    nodes = materialize(
        compared_ids(snapshots).where("(o is null) <> (n is null)")
        .select(*PAIR, "id", F.col("o").isNotNull().alias("gone"), row["type"].alias("type"), row["name"].alias("name"),
                row["parent"].alias("parent"), row["relatives"].alias("relatives"))
        .where(F.col("type").isin(*PUBLISHED) & F.col("name").isNotNull())
        .select(*PAIR, "id", "gone", "type", "name", _ids("parent").alias("parents"), _ids("relatives").alias("relatives")))
    removed, come = nodes.where("gone").drop("gone"), nodes.where("not gone").drop("gone")
    matched = nodes.select(*PAIR, F.col("id").alias("old_id"), F.col("id").alias("new_id")).limit(0)
    while True:
        gone = materialize(_with_new_ids(removed, matched))
        found = materialize(_sure_matches(
            gone.join(matched.withColumnRenamed("old_id", "id"), [*PAIR, "id"], "left_anti"),
            come.join(matched.withColumnRenamed("new_id", "id"), [*PAIR, "id"], "left_anti")))
        if found.isEmpty():
            break
        matched = materialize(matched.unionByName(found))
    old = gone.withColumnsRenamed({"id": "old_id", "parents": "p", "relatives": "r"})
    new = come.withColumnRenamed("id", "new_id").drop("type", "name")
    score = F.lit(NAME_SCORE) + F.when(F.col("same_parents"), PARENT_SCORE).otherwise(0) + F.when(F.col("same_relatives"), RELATIVES_SCORE).otherwise(0)
    return (matched.join(old, [*PAIR, "old_id"]).join(new, [*PAIR, "new_id"])
            .select(*PAIR, "type", "name", "old_id", "new_id", (F.col("p") == F.col("parents")).alias("same_parents"),
                    (F.col("r") == F.col("relatives")).alias("same_relatives"))
            .withColumn("score", F.round(score, 1)))
