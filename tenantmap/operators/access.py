"""Access reviews: who gained, lost or changed access to a workspace between two crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantmap.session import materialize
from tenantmap.sources import responses as landed


def _members(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Workspaces whose member list is complete, and the members on these lists."""
    parsed = materialize(landed.parse_responses(landed.of_table(responses, "users")).drop("body"))
    counted = landed.counted_responses(parsed).join(landed.complete_lists(parsed), "base", "left_semi")
    person = F.lower(F.regexp_replace("identifier", r"(?U)^\s+|\s+$", ""))
    people = landed.scan_entity(counted, "users").select("workspace_id", person.alias("person"), "access_right")
    return counted.select("workspace_id").distinct(), people.where("person <> ''")


def access_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per workspace and person whose access differs between two crawls' raw responses:
    ``workspace_id, person, change, old_roles, new_roles``.

    ``change`` is 'granted', 'revoked' or 'changed'. A person is an identifier without
    surrounding white space and in lower case. A workspace is compared only if every page of
    its member list has a valid response in both crawls, so a failed request never looks
    like lost access.
    """
    (old_lists, old), (new_lists, new) = _members(before), _members(after)
    sides = (old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
             .join(old_lists.intersect(new_lists), "workspace_id", "left_semi"))
    roles = lambda new: F.array_sort(F.collect_set(F.when(F.col("new") == new, F.col("access_right"))))
    change = F.when(~F.col("was"), "granted").when(~F.col("is"), "revoked").when(F.col("old_roles") != F.col("new_roles"), "changed")
    return (sides.groupBy("workspace_id", "person")
            .agg(roles(False).alias("old_roles"), roles(True).alias("new_roles"),
                 F.bool_or(~F.col("new")).alias("was"), F.bool_or("new").alias("is"))
            .select("workspace_id", "person", change.alias("change"), "old_roles", "new_roles").where("change is not null"))
