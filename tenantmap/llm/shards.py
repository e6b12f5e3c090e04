"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a hash of their group, then by a hash of their own key. Each round
counts the exact bytes of the cells around every shard boundary that is not settled, takes
the cell edge nearest to the wanted byte position, and looks into that cell only if the
edge is off by more than the tolerance. Cells are bounded in number, so only those sums
reach the driver. A group of equal rows is cut only if it is larger than a shard. When all
boundaries are settled the rows move once, to be numbered within their shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantmap.session import materialize

DIGIT_BITS = 12
DIGITS = 5  # of each hash: 60 bits
ROWS_PER_TASK = 100_000


def _digit(high: Column, low: Column, at: int) -> Column:
    value = high if at < DIGITS else low
    return F.shiftright(value, DIGIT_BITS * (DIGITS - 1 - at % DIGITS)).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def _prefix(high: Column, low: Column, digits: int) -> Column:
    """The first ``digits`` digits of a row's place, as text."""
    return F.concat_ws(".", *(_digit(high, low, i).cast("string") for i in range(digits))) if digits else F.lit("")


def find_splitters(rows: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Boundaries ``(group hash, row hash)`` between shards; a row at or above one lies behind it."""
    high, low = F.col("_high"), F.col("_low")
    total = rows.agg(F.sum("_size")).first()[0] or 0
    share = total / shards
    # Per boundary: wanted bytes below, digits so far, and bytes below that cell.
    open_ = {i: ((), 0) for i in range(1, shards)} if total else {}
    found = {i: ((1 << DIGIT_BITS,), 0) for i in range(1, shards)}
    for level in range(2 * DIGITS):
        if not open_:
            break
        cells = sorted({".".join(map(str, p)) for p, _ in open_.values()})
        counted = (rows.where(_prefix(high, low, level).isin(cells)) if level else rows)
        sums: dict[str, list[tuple[int, int]]] = {}
        for r in counted.groupBy(_prefix(high, low, level).alias("cell"), _digit(high, low, level).alias("digit")).agg(
                F.sum("_size").alias("bytes")).collect():  # at most 4,096 cells for each open boundary
            sums.setdefault(r["cell"], []).append((r["digit"], r["bytes"]))
        for i, (prefix, below) in list(open_.items()):
            wanted, edges = share * i, []
            for digit, size in sorted(sums[".".join(map(str, prefix))]):
                edges.append((abs(below - wanted), digit, below))
                if below + size >= wanted:
                    edges.append((abs(below + size - wanted), digit + 1, below + size))
                    break
                below += size
            error, digit, _ = min(edges)
            found[i] = ((*prefix, digit), 0)
            inside = edges[-2]
            open_[i] = ((*prefix, inside[1]), inside[2])
            one_group = level == DIGITS - 1  # the cell holds rows of one group hash
            if error <= share * tolerance or one_group and edges[-1][2] - inside[2] <= share:
                del open_[i]
    return sorted(_number(digits) for digits, _ in found.values())


def _number(digits: tuple[int, ...]) -> tuple[int, int]:
    """A boundary's digits as the two hashes that it stands for."""
    value = 0
    for i in range(2 * DIGITS):
        value = (value << DIGIT_BITS) + (digits[i] if i < len(digits) else 0)
    return value >> (DIGIT_BITS * DIGITS), value & ((1 << DIGIT_BITS * DIGITS) - 1)


def shard_rows(rows: DataFrame, shards: int, size: str, group: str, key: str, tolerance: float = 0.01) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    ``size`` is the column to balance; rows equal in ``group`` stay together unless they are
    more than a shard holds, so a shard may miss its share by half a group at either end;
    ``key`` orders rows of one group. Null groups and keys count as equal values. ``rows`` is read once
    per round, so pass a stored table. Existing columns ``shard`` and ``slot`` are replaced.
    """
    hashed = lambda c: F.shiftrightunsigned(F.xxhash64(c), 64 - DIGIT_BITS * DIGITS)
    placed = rows.drop("shard", "slot").withColumns({"_high": hashed(group), "_low": hashed(key), "_size": F.col(size)})
    behind = lambda at: ((F.col("_high") > at[0]) | ((F.col("_high") == at[0]) & (F.col("_low") >= at[1]))).cast("int")
    splitters = find_splitters(placed, shards, tolerance)
    placed = placed.withColumn("shard", reduce(lambda a, b: a + b, map(behind, splitters), F.lit(0)))
    tasks = max(1, -(-placed.count() // (shards * ROWS_PER_TASK)))
    placed = placed.withColumn("_task", F.pmod(F.xxhash64("_low", "_high"), F.lit(tasks)).cast("int"))
    before = (placed.groupBy("shard", "_task").agg(F.count("*").alias("_n"))
              .select("shard", "_task", F.coalesce(F.sum("_n").over(
                  Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")))
    numbered = placed.withColumn("_at", F.row_number().over(Window.partitionBy("shard", "_task").orderBy("_high", "_low")))
    return (numbered.join(before, ["shard", "_task"])
            .withColumn("slot", (F.col("_before") + F.col("_at") - 1).cast("long"))
            .select(*(c for c in rows.columns if c not in ("shard", "slot")), "shard", "slot"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every document, balanced by UTF-8 bytes of text plus eight; equal texts stay together where they fit.

    Reads ``doc_id`` and ``text`` only. A null text is empty. No documents give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")))
    return shard_rows(rows, shards, "size", "text_hash", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
