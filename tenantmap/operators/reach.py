"""Reachability over links: connected groups, smallest sources, strongly connected groups, longest chains.

Links are rows ``src, dst``; vertices may be of any type that sorts, structs included. Each
analysis goes in rounds of one join and one aggregation, keeps every round in the session's
work folder, and ends when nothing changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantmap.session import materialize, stored


def connected_groups(members: DataFrame) -> DataFrame:
    """``v, c, size``: each vertex with the smallest one and the number of vertices of its connected group.

    ``members`` has rows ``n, v`` with a number ``n``; vertices that share a number are linked.
    The vertices are shuffled to find the least number of each, and groups are then found
    among the numbers alone, which take little space.
    """
    members = stored(members.where(F.col("v").isNotNull()))
    firsts = stored(members.groupBy("v").agg(F.min("n").alias("n")))
    links = members.join(firsts.withColumnRenamed("n", "first"), "v").select(F.col("n").alias("a"), F.col("first").alias("b"))
    merged = _merged_numbers(links)
    groups = stored(firsts.join(merged, "n", "left").select("v", F.coalesce("into", "n").alias("n")))
    least = groups.groupBy("n").agg(F.min("v").alias("c"), F.count(F.lit(1)).alias("size"))
    return groups.join(least, "n").select("v", "c", "size")


def _merged_numbers(links: DataFrame) -> DataFrame:
    """``n, into``: every number in links ``a, b`` between different ones, with one number for its connected group.

    In each round every number merges into one of its neighbours or stays, whichever comes
    first in a new random order, and links are kept between the merged ones. That leaves at
    most about two thirds of the numbers, so all rounds together store little more than the first.
    """
    def pairs(a: str, b: str) -> DataFrame:
        return links.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()

    links, steps = stored(pairs("a", "b")), []
    while not steps or not links.isEmpty():
        place = lambda number: F.xxhash64(F.lit(len(steps)), number)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min_by("b", place("b")).alias("b"))
        steps.append(stored(first.select(F.col("a").alias("n"), F.when(place("a") < place("b"), F.col("a")).otherwise(F.col("b")).alias("into"))))
        links = (links.join(steps[-1].select(F.col("n").alias("a"), F.col("into").alias("c")), "a")
                 .join(steps[-1].select(F.col("n").alias("b"), F.col("into").alias("d")), "b"))
        links = stored(pairs("c", "d"))
    merged = steps.pop()
    while steps:
        later = merged.select(F.col("n").alias("into"), F.col("into").alias("last"))
        merged = stored(steps.pop().join(later, "into", "left").select("n", F.coalesce("last", "into").alias("into")))
    return merged


def smallest_sources(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """``v, c``: for each row ``v`` of ``vertices`` the smallest vertex that reaches it, itself included.

    Vertices offer their smallest source along their links when it has changed, and then
    take over the source of that source, so long chains shrink by about half per round.
    """
    labels = materialize(vertices.select("v", F.col("v").alias("c"), F.lit(True).alias("moved")))
    while True:
        offers = (links.join(labels.where("moved").select(F.col("v").alias("src"), "c"), "src")
                  .select(F.col("dst").alias("v"), "c"))
        best = (labels.select("v", "c", F.col("c").alias("old")).unionByName(offers, allowMissingColumns=True)
                .groupBy("v").agg(F.min("c").alias("c"), F.min("old").alias("old")))
        source = best.select(F.col("v").alias("c"), F.col("c").alias("cc"))
        least = F.least("c", F.coalesce("cc", "c"))
        labels = materialize(best.join(source, "c", "left").select("v", least.alias("c"), (least != F.col("old")).alias("moved")))
        if labels.where("moved").isEmpty():
            return labels.select("v", "c")


def _way(name: str, vertex: str) -> Column:
    return F.struct(F.lit(name).alias("way"), F.col(vertex).alias("id"))


def _between_links(links: DataFrame) -> DataFrame:
    """``links`` without repeats and without most of those that lead to a dead end or start where none arrives.

    Such links are in no cycle. They are dropped from both sides as long as that at least halves what is left.
    """
    left = stored(links)
    before, now = None, left.count()
    while now and (before is None or 2 * now <= before):
        onward = left.join(left.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
        onward = stored(onward.select("src", "dst"))
        left = stored(onward.join(onward.select(F.col("dst").alias("src")).distinct(), "src", "left_semi").select("src", "dst"))
        before, now = now, left.count()
    return stored(left.distinct())


def strong_groups(links: DataFrame) -> DataFrame:
    """``v, group_id``: the vertices that reach each other around a cycle, with the smallest of them.

    A vertex is in the group of ``m`` if ``m`` is both the smallest vertex that reaches it and
    the smallest that it reaches. These groups are taken out. Members of any other group
    agree in both values, so links between vertices that differ in one are dropped, and the
    rest is solved again. Vertices that are in no cycle, or only linked with themselves, have no row.
    """
    left = _between_links(links.where(F.col("src") != F.col("dst")).select("src", "dst"))
    found = left.select(F.col("src").alias("v"), F.col("src").alias("group_id")).limit(0)
    while not left.isEmpty():
        both = materialize(left.select(_way("from", "src").alias("src"), _way("from", "dst").alias("dst"))
                           .unionByName(left.select(_way("to", "dst").alias("src"), _way("to", "src").alias("dst"))))
        ends = both.select(F.col("src").alias("v")).unionByName(both.select(F.col("dst").alias("v"))).distinct()
        least = materialize(smallest_sources(both, ends).groupBy(F.col("v.id").alias("v")).agg(
            F.min(F.when(F.col("v.way") == "from", F.col("c.id"))).alias("first"),
            F.min(F.when(F.col("v.way") == "to", F.col("c.id"))).alias("last")))
        found = found.unionByName(least.where("first = last").select("v", F.col("first").alias("group_id")))
        open_ends = least.where("first <> last")
        left = materialize(left.join(open_ends.withColumnRenamed("v", "src"), "src")
                           .join(open_ends.withColumnRenamed("v", "dst"), ["dst", "first", "last"]).select("src", "dst"))
    found = materialize(found)
    return found.join(found.groupBy("group_id").count().where("count > 1"), "group_id", "left_semi").select("v", "group_id")


def longest_chains(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """``v, depth``: the number of links in the longest chain that ends at each vertex; NULL on or behind a cycle.

    ``links`` are distinct, and ``vertices`` holds all their ends. A vertex whose every
    predecessor is resolved gets one more than the deepest of them.
    """
    indeg = links.groupBy(F.col("dst").alias("v")).agg(F.count(F.lit(1)).alias("indeg"))
    state = materialize(vertices.join(indeg, "v", "left").select(
        "v", F.coalesce("indeg", F.lit(0)).alias("indeg"), F.when(F.col("indeg").isNull(), F.lit(0)).alias("depth")))
    while True:
        resolved = state.where(F.col("depth").isNotNull()).select(F.col("v").alias("src"), F.col("depth").alias("d"))
        done = (links.join(resolved, "src").groupBy(F.col("dst").alias("v"))
                .agg(F.count(F.lit(1)).alias("done"), F.max("d").alias("deepest")))
        ready = F.when(F.col("done") == F.col("indeg"), F.col("deepest") + 1)
        state = materialize(state.join(done, "v", "left").select(
            "v", "indeg", F.coalesce("depth", ready).alias("depth"), (F.col("depth").isNull() & ready.isNotNull()).alias("fresh")))
        if state.where("fresh").isEmpty():
            return state.select("v", F.col("depth").cast("int").alias("depth"))
        state = state.drop("fresh")
