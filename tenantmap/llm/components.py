"""Connected components of links between numbered items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantmap.llm.exchange import BROADCAST_BYTES
from tenantmap.session import materialize

LABEL_BYTES = 16


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every item in ``a`` or ``b`` of ``links``.

    Every item repeatedly takes the smallest label among its own and its neighbours', then
    the label of that label, which about halves long chains in each round. One checkpoint a
    round cuts the plan; the loop ends when no label changes. No links give no rows.

    Labels are broadcast if they are measured to be few, so a round shuffles only offers.
    """
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                             F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))).alias("pair")
    pairs = materialize(links.where("a <> b").select(ends).select("pair.*").distinct())  # items are their own neighbours, too
    labels = materialize(pairs.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")))
    near = F.broadcast if labels.count() * LABEL_BYTES <= BROADCAST_BYTES else lambda table: table
    while True:
        own = F.when(F.col("a") == F.col("b"), F.col("component"))
        best = (pairs.join(near(labels.withColumnRenamed("id", "a")), "a")
                .groupBy(F.col("b").alias("id")).agg(F.min("component").alias("component"), F.min(own).alias("old")))
        onward = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        best = materialize(best.join(near(onward), "component").select("id", F.least("component", "next").alias("component"), "old"))
        labels = best.select("id", "component")
        if best.where("component <> old").isEmpty():
            return labels
