"""Node exports over time: cleaning, keyed comparison, change history and versions.

An export is the set of node rows stored under one ``snapshot_ts``. Exports pass through
CSV, so ids may carry literal quotes and empty text stands for a missing value; cleaning
undoes both. A keyed comparison keeps one row per id and export: the greatest by
``(type, name, parent, relatives, fill, image)`` with NULL lowest, which is how Spark
orders structs.

Comparisons never join the two sides. Rows of both exports are tagged with their side
and grouped by ``(pair, id)`` once; the per-side maximum is the kept row. That is a
single shuffle whose key is the node id, so no export or id value concentrates work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantmap.functions import empty_as_null, strip_wrapping_quotes

VALUE_FIELDS = ("name", "type", "parent", "relatives", "fill", "image")
ORDER_FIELDS = ("type", "name", "parent", "relatives", "fill", "image")
ROW_FIELDS = ("id", "name", "type", "parent", "relatives", "fill", "image")



def _null() -> Column:
    return F.lit(None).cast("string")


def clean_rows(snapshots: DataFrame) -> DataFrame:
    """Unquote ids and turn empty text into NULL; keeps every stored row."""
    cols = [F.col("snapshot_ts")]
    for name in ROW_FIELDS:
        c = strip_wrapping_quotes(name) if name == "id" else F.col(name)
        cols.append(empty_as_null(c).alias(name))
    return snapshots.select(*cols)


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Cleaned exports with rows landed twice counted once; two different rows with one
    id in one export both stay."""
    return clean_rows(snapshots).distinct()


def _kept() -> Column:
    return F.struct(*[F.col(f) for f in ORDER_FIELDS])


def latest_row_per_key(snapshots: DataFrame) -> DataFrame:
    """Per export and cleaned id, the row a keyed comparison uses."""
    return (clean_rows(snapshots)
            .groupBy("snapshot_ts", "id")
            .agg(F.max(_kept()).alias("r"))
            .select("snapshot_ts", "id", *[F.col(f"r.{f}").alias(f) for f in VALUE_FIELDS]))


def export_times(snapshots: DataFrame) -> DataFrame:
    """The distinct export times with their predecessor and successor.

    The list has one row per export, so ordering it in a single partition is cheap.
    """
    w = Window.orderBy("snapshot_ts")
    return (snapshots.select("snapshot_ts").distinct()
            .select("snapshot_ts",
                    F.lag("snapshot_ts").over(w).alias("prev_ts"),
                    F.lead("snapshot_ts").over(w).alias("next_ts"),
                    F.row_number().over(w).alias("seq")))


def _classified(grouped: DataFrame, pair_cols: list[str]) -> DataFrame:
    """Turn per-id old/new kept rows (structs ``o`` and ``n``) into change rows."""
    changed = F.filter(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"o.{f}").alias("old_value"),
                           F.col(f"n.{f}").alias("new_value")) for f in VALUE_FIELDS]),
        lambda x: ~x["old_value"].eqNullSafe(x["new_value"]),
    )
    entries = (
        F.when(F.col("o").isNull(),
               F.array(F.struct(F.lit("added").alias("change"), _null().alias("field"),
                                _null().alias("old_value"), _null().alias("new_value"))))
        .when(F.col("n").isNull(),
              F.array(F.struct(F.lit("removed").alias("change"), _null().alias("field"),
                               _null().alias("old_value"), _null().alias("new_value"))))
        .otherwise(F.transform(changed, lambda x: F.struct(
            F.lit("changed").alias("change"), x["field"].alias("field"),
            x["old_value"].alias("old_value"), x["new_value"].alias("new_value"))))
    )
    return (grouped.select(*pair_cols, F.col("id").alias("key"), F.explode(entries).alias("e"))
            .select(*pair_cols, "key", "e.change", "e.field", "e.old_value", "e.new_value"))


def _side_rows(rows: DataFrame, side: str) -> DataFrame:
    return rows.select("id", F.lit(side).alias("side"), _kept().alias("r"))


def _group_sides(tagged: DataFrame, keys: list[str]) -> DataFrame:
    return tagged.groupBy(*keys).agg(
        F.max(F.when(F.col("side") == "old", F.col("r"))).alias("o"),
        F.max(F.when(F.col("side") == "new", F.col("r"))).alias("n"),
    )


def compare_exports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id the kept old row ``o`` and new row ``n`` (NULL when absent).

    ``old`` and ``new`` are raw or cleaned node rows of one export each.
    """
    tagged = _side_rows(clean_rows(_with_ts(old)), "old").unionByName(
        _side_rows(clean_rows(_with_ts(new)), "new"))
    return _group_sides(tagged, ["id"])


def _with_ts(df: DataFrame) -> DataFrame:
    return df if "snapshot_ts" in df.columns else df.withColumn("snapshot_ts", F.lit(None).cast("timestamp"))


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keyed comparison of two exports: ``key, change, field, old_value, new_value``.

    'added' and 'removed' rows carry NULL field and values; 'changed' gives one row per
    field that differs null-safely.
    """
    return _classified(compare_exports(old, new), [])


def _kept_row_columns(struct_name: str) -> list[Column]:
    return [F.col("id")] + [F.col(f"{struct_name}.{f}").alias(f) for f in VALUE_FIELDS]


def diff_added(old: DataFrame, new: DataFrame) -> DataFrame:
    """Kept rows of ids present only in ``new``."""
    g = compare_exports(old, new)
    return g.where(F.col("o").isNull()).select(*_kept_row_columns("n")).select(*ROW_FIELDS)


def diff_removed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Kept rows of ids present only in ``old``."""
    g = compare_exports(old, new)
    return g.where(F.col("n").isNull()).select(*_kept_row_columns("o")).select(*ROW_FIELDS)


def diff_changed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Field-level changes of ids present in both exports."""
    g = compare_exports(old, new).where(F.col("o").isNotNull() & F.col("n").isNotNull())
    return _classified(g, []).select("key", "field", "old_value", "new_value")


def _paired_rows(snapshots: DataFrame) -> DataFrame:
    """Every cleaned row twice: as the new side of the pair ending at its export and as
    the old side of the pair starting there. Columns ``old_ts, new_ts, id, side, r``."""
    rows = clean_rows(snapshots).join(export_times(snapshots), "snapshot_ts")
    as_new = rows.where(F.col("prev_ts").isNotNull()).select(
        F.col("prev_ts").alias("old_ts"), F.col("snapshot_ts").alias("new_ts"), "id",
        F.lit("new").alias("side"), _kept().alias("r"))
    as_old = rows.where(F.col("next_ts").isNotNull()).select(
        F.col("snapshot_ts").alias("old_ts"), F.col("next_ts").alias("new_ts"), "id",
        F.lit("old").alias("side"), _kept().alias("r"))
    return as_new.unionByName(as_old)


def change_history_of_pairs(snapshots: DataFrame, pairs: DataFrame) -> DataFrame:
    """Change sets of the given export pairs ``old_ts, new_ts`` over raw export rows."""
    rows = clean_rows(snapshots)
    as_new = rows.join(pairs.withColumnRenamed("new_ts", "snapshot_ts"), "snapshot_ts").select(
        "old_ts", F.col("snapshot_ts").alias("new_ts"), "id", F.lit("new").alias("side"), _kept().alias("r"))
    as_old = rows.join(pairs.withColumnRenamed("old_ts", "snapshot_ts"), "snapshot_ts").select(
        F.col("snapshot_ts").alias("old_ts"), "new_ts", "id", F.lit("old").alias("side"), _kept().alias("r"))
    grouped = _group_sides(as_new.unionByName(as_old), ["old_ts", "new_ts", "id"])
    return _classified(grouped, ["old_ts", "new_ts"])


def compared_ids(snapshots: DataFrame) -> DataFrame:
    """Per pair of consecutive exports and id the kept old row ``o`` and new row ``n`` (NULL when absent)."""
    return _group_sides(_paired_rows(snapshots), ["old_ts", "new_ts", "id"])


def change_history(snapshots: DataFrame) -> DataFrame:
    """The change set of every pair of consecutive exports, in one job.

    Columns ``old_ts, new_ts, key, change, field, old_value, new_value``. An id that
    leaves and returns is removed in one pair and added in a later one.
    """
    grouped = compared_ids(snapshots)
    return _classified(grouped, ["old_ts", "new_ts"])


def pair_status(grouped: DataFrame) -> Column:
    changed = F.exists(
        F.array(*[F.struct(F.col(f"o.{f}").alias("a"), F.col(f"n.{f}").alias("b")) for f in VALUE_FIELDS]),
        lambda x: ~x["a"].eqNullSafe(x["b"]))
    return (F.when(F.col("o").isNull(), F.lit("added"))
            .when(F.col("n").isNull(), F.lit("removed"))
            .when(changed, F.lit("changed")))


def change_summary(snapshots: DataFrame) -> DataFrame:
    """Number of added, removed and changed ids per export pair and node type."""
    grouped = compared_ids(snapshots)
    return (grouped
            .select("old_ts", "new_ts",
                    F.coalesce(F.col("n.type"), F.col("o.type")).alias("node_type"),
                    pair_status(grouped).alias("change"))
            .where(F.col("change").isNotNull())
            .groupBy("old_ts", "new_ts", "node_type", "change")
            .agg(F.count(F.lit(1)).alias("n_ids")))


def export_on(snapshots: DataFrame, when: str | dt.date | dt.datetime) -> DataFrame:
    """Rows of one export, named by its exact time or by its UTC day.

    A day selects the latest export of that day.
    """
    if isinstance(when, dt.datetime) or (isinstance(when, str) and len(when) > 10):
        return snapshots.where(F.col("snapshot_ts") == F.lit(when).cast("timestamp"))
    start = F.lit(str(when)).cast("date").cast("timestamp")
    # A range on the column itself, so the scan can skip row groups by statistics.
    of_day = snapshots.where((F.col("snapshot_ts") >= start)
                             & (F.col("snapshot_ts") < start + F.expr("INTERVAL 1 DAY")))
    last = of_day.agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return of_day.join(last, "snapshot_ts", "left_semi")


def latest_snapshot_pair(snapshots: DataFrame) -> DataFrame:
    """One row ``old_ts, new_ts`` with the two newest export times; none with fewer."""
    top = snapshots.select("snapshot_ts").distinct().orderBy(F.desc("snapshot_ts")).limit(2)
    return (top.agg(F.min("snapshot_ts").alias("old_ts"), F.max("snapshot_ts").alias("new_ts"),
                    F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == 2).select("old_ts", "new_ts"))


def snapshot_inventory(snapshots: DataFrame) -> DataFrame:
    """Stored exports newest first: stored rows, distinct cleaned ids, landing span."""
    per_export = (snapshots
                  .select("snapshot_ts", "landed_at", empty_as_null(strip_wrapping_quotes("id")).alias("cid"))
                  .groupBy("snapshot_ts")
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.countDistinct("cid").alias("n_ids"),
                       F.min("landed_at").alias("first_landed"),
                       F.max("landed_at").alias("last_landed")))
    return per_export.select(
        "snapshot_ts",
        F.row_number().over(Window.orderBy(F.desc("snapshot_ts"))).cast("int").alias("rank"),
        "n_rows", "n_ids", "first_landed", "last_landed")


def duplicate_snapshot_keys(snapshots: DataFrame) -> DataFrame:
    """Ids with more than one distinct cleaned row in one export."""
    return (clean_snapshots(snapshots).groupBy("snapshot_ts", "id")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def flapping_keys(snapshots: DataFrame) -> DataFrame:
    """Ids that are missing from some export between their first and last one.

    ``n_missing`` counts the exports in between without the id; ``n_returns`` the times
    it is back right after an export without it.
    """
    seq = export_times(snapshots).select("snapshot_ts", "seq")
    present = (snapshots.select("snapshot_ts", strip_wrapping_quotes("id").alias("id"))
               .distinct().join(seq, "snapshot_ts"))
    w = Window.partitionBy("id").orderBy("seq")
    gaps = present.withColumn("gap", F.col("seq") - F.lag("seq").over(w) - 1)
    return (gaps.groupBy("id")
            .agg(F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
                 F.coalesce(F.sum("gap"), F.lit(0)).cast("int").alias("n_missing"),
                 F.count(F.when(F.col("gap") > 0, True)).cast("int").alias("n_returns"))
            .where(F.col("n_missing") > 0))


HISTORY_COLUMNS = ("id", "valid_from", "valid_to", *VALUE_FIELDS)


def node_versions(kept: DataFrame, times: DataFrame) -> DataFrame:
    """Versions of every id from kept rows ``snapshot_ts, id, <values>`` and the export
    list ``snapshot_ts, prev_ts, next_ts``.

    A version starts where the id is present and was absent or different in the
    previous export; it ends at the first later export without the id or with other
    values (``valid_to`` NULL while it lasts to the newest export).
    """
    rows = kept.join(times.select("snapshot_ts", "prev_ts", "next_ts"), "snapshot_ts")
    prev = kept.select(F.col("snapshot_ts").alias("p_ts"), F.col("id").alias("p_id"), _kept().alias("p"))
    same = (F.col("prev_ts") == F.col("p_ts")) & F.col("id").eqNullSafe(F.col("p_id"))
    flagged = (rows.withColumn("r", _kept())
               .join(prev, same, "left")
               .withColumn("starts", F.col("p").isNull() | ~F.col("p").eqNullSafe(F.col("r"))))
    w = Window.partitionBy("id").orderBy("snapshot_ts").rowsBetween(Window.unboundedPreceding, 0)
    grouped = flagged.withColumn("version", F.sum(F.col("starts").cast("int")).over(w))
    return (grouped.groupBy("id", "version")
            .agg(F.min("snapshot_ts").alias("valid_from"),
                 F.max_by("next_ts", "snapshot_ts").alias("valid_to"),
                 F.first("r").alias("r"))
            .select("id", "valid_from", "valid_to", *[F.col(f"r.{f}").alias(f) for f in VALUE_FIELDS]))


def node_history_scd2(snapshots: DataFrame) -> DataFrame:
    """Versioned history of every node over all exports (one row per unchanged stretch)."""
    return node_versions(latest_row_per_key(snapshots), export_times(snapshots))


def history_exports(history: DataFrame, merged_times: DataFrame) -> DataFrame:
    """Expand stored versions back into kept rows of the exports they cover.

    Export times are numbered; each version lists the numbers it spans and is matched
    to the export list by an equi-join on that number.
    """
    w = Window.orderBy("snapshot_ts")
    seq = merged_times.select("snapshot_ts").distinct().select(
        "snapshot_ts", F.row_number().over(w).alias("seq"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .cast("int").alias("last_seq"))
    spans = (history
             .join(seq.select(F.col("snapshot_ts").alias("valid_from"), F.col("seq").alias("from_seq"),
                              "last_seq"), "valid_from")
             .join(seq.select(F.col("snapshot_ts").alias("valid_to"), F.col("seq").alias("to_seq")),
                   "valid_to", "left")
             .withColumn("seq", F.explode(F.sequence(
                 F.col("from_seq"), F.coalesce(F.col("to_seq") - 1, F.col("last_seq"))))))
    return spans.join(seq.select("seq", "snapshot_ts"), "seq").select("snapshot_ts", "id", *VALUE_FIELDS)


def merge_exports(history: DataFrame, merged_times: DataFrame, exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert new exports into a stored history.

    ``history`` holds versions, ``merged_times`` the export times already merged, and
    ``exports`` raw rows of one or more exports. An export already merged replaces its
    earlier rows, so merging it again changes nothing; a late export is placed by its
    time. Returns the new history and the new list of merged export times.

    Meant for late and repeated exports; :func:`merge_next` takes new ones in time order.
    Only ids that can change are recomputed: ids in the new exports and ids with a version
    in the time from the export before the first new one to the last. Their versions are
    expanded back to per-export rows; every other version is kept as stored.
    """
    new_kept = latest_row_per_key(exports)
    new_times = exports.select("snapshot_ts").distinct()
    all_times = merged_times.select("snapshot_ts").unionByName(new_times).distinct()
    w = Window.orderBy("snapshot_ts")
    times = all_times.select("snapshot_ts", F.lag("snapshot_ts").over(w).alias("prev_ts"),
                             F.lead("snapshot_ts").over(w).alias("next_ts"))
    span = times.join(new_times, "snapshot_ts").agg(
        F.min(F.coalesce("prev_ts", "snapshot_ts")).alias("low"), F.max("snapshot_ts").alias("high")).first()
    covers = ((F.col("valid_from") <= F.lit(span["high"]).cast("timestamp"))
              & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(span["low"]).cast("timestamp"))))
    affected = (new_kept.select(F.col("id").alias("aid"))
                .unionByName(history.where(covers).select(F.col("id").alias("aid"))).distinct())
    same_id = F.col("id").eqNullSafe(F.col("aid"))
    touched = history.join(affected, same_id, "left_semi")
    kept_as_is = history.join(affected, same_id, "left_anti")
    old_kept = history_exports(touched, merged_times).join(new_times, "snapshot_ts", "left_anti")
    redone = node_versions(old_kept.unionByName(new_kept), times)
    return kept_as_is.select(*HISTORY_COLUMNS).unionByName(redone.select(*HISTORY_COLUMNS)), all_times


def merge_next(history: DataFrame, export: DataFrame, ts: dt.datetime) -> DataFrame:
    """Merge one export of time ``ts``, not older than any merged before, into a stored history.

    Only open versions are compared with it: those that changed or left are closed, and
    new and changed ids open a version. Closed versions stay as they are, so a merge costs
    the same however long the history is. If the newest export is merged again, what it did
    before is undone first, so a corrected export replaces it.
    """
    at, none = F.lit(ts).cast("timestamp"), F.lit(None).cast("timestamp")
    history = history.where(F.col("valid_from") < at).withColumn("valid_to", F.when(F.col("valid_to") < at, F.col("valid_to")))
    stored = (history.where("valid_to is null")
              .select(F.col("id").alias("old_id"), F.col("valid_from").alias("since"), _kept().alias("o")))
    new = latest_row_per_key(export).select("id", _kept().alias("n"))
    same = F.col("o").eqNullSafe(F.col("n"))
    before = F.when(F.col("o").isNotNull(), F.struct(
        F.col("old_id").alias("id"), F.col("since").alias("valid_from"), F.when(~same, at).alias("valid_to"), F.col("o").alias("r")))
    after = F.when(F.col("n").isNotNull() & ~same, F.struct(
        F.col("id"), at.alias("valid_from"), none.alias("valid_to"), F.col("n").alias("r")))
    merged = (stored.join(new, F.col("old_id").eqNullSafe(F.col("id")), "full")
              .select(F.explode(F.array_compact(F.array(before, after))).alias("v"))
              .select("v.id", "v.valid_from", "v.valid_to", *[F.col(f"v.r.{f}").alias(f) for f in VALUE_FIELDS]))
    return history.where("valid_to is not null").select(*HISTORY_COLUMNS).unionByName(merged)


def link_changes(snapshots: DataFrame) -> DataFrame:
    """Lineage links added or removed between consecutive exports.

    The links of an export come from its kept rows: every element ``p`` of the
    comma-joined ``parent`` gives ``p -> id`` ('parent') and every element ``r`` of
    ``relatives`` gives ``id -> r`` ('relative'). A field diff reports a changed list as
    a whole; this names each link. Columns ``old_ts, new_ts, src, dst, kind, change``.
    """
    kept = latest_row_per_key(snapshots).join(export_times(snapshots), "snapshot_ts")
    parents = kept.select("snapshot_ts", "prev_ts", "next_ts", F.explode(F.split("parent", ",")).alias("src"),
                          F.col("id").alias("dst"), F.lit("parent").alias("kind"))
    relatives = kept.select("snapshot_ts", "prev_ts", "next_ts", F.col("id").alias("src"),
                            F.explode(F.split("relatives", ",")).alias("dst"), F.lit("relative").alias("kind"))
    links = parents.unionByName(relatives).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    as_new = links.where(F.col("prev_ts").isNotNull()).select(
        F.col("prev_ts").alias("old_ts"), F.col("snapshot_ts").alias("new_ts"), "src", "dst", "kind",
        F.lit(0).alias("in_old"), F.lit(1).alias("in_new"))
    as_old = links.where(F.col("next_ts").isNotNull()).select(
        F.col("snapshot_ts").alias("old_ts"), F.col("next_ts").alias("new_ts"), "src", "dst", "kind",
        F.lit(1).alias("in_old"), F.lit(0).alias("in_new"))
    both = (as_new.unionByName(as_old).groupBy("old_ts", "new_ts", "src", "dst", "kind")
            .agg(F.max("in_old").alias("o"), F.max("in_new").alias("n")))
    return (both.where(F.col("o") != F.col("n"))
            .select("old_ts", "new_ts", "src", "dst", "kind",
                    F.when(F.col("n") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change")))
