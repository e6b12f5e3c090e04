"""Joins of whole texts with small per-document tables, and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantmap.session import new_work_dir

BROADCAST_BYTES = 48 << 20
HEAVY_KEYS = 10_000
ROW_GROUP_BYTES = 32 << 20  # a writing task holds one row group in memory


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back: compressed, and safe from lost executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_notes(docs: DataFrame, notes: DataFrame, key: str, how: str, row_bytes: str) -> DataFrame:
    """Join texts with a stored table of notes on them.

    The notes are broadcast if their size, by the SQL expression ``row_bytes``, is measured
    to be small, which spares shuffling all texts; otherwise both sides are shuffled.
    """
    size = notes.agg(F.sum(F.expr(row_bytes))).first()[0] or 0
    return docs.join(F.broadcast(notes) if size <= BROADCAST_BYTES else notes, key, how)


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of stored ``rows`` with a stored ``table`` that has one row per key and, in ``n``, how many rows hold it.

    Keys that hold more than one in ``HEAVY_KEYS`` of these rows are broadcast. There are always
    fewer than ``HEAVY_KEYS`` of them, so this is small at any size, and no task of the shuffle
    that joins the others gets a large share of the rows. ``n`` is left out of the result.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    heavy = F.broadcast(table.where(F.col("n") > total / HEAVY_KEYS))
    others = rows.join(heavy.select(*keys), keys, "left_anti").join(table.where(F.col("n") <= total / HEAVY_KEYS), keys)
    return rows.join(heavy, keys).unionByName(others).drop("n")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated rows, which are those that share a ``doc_id``. Only ids are shuffled unless some repeat."""
    repeated = stored(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    return join_notes(docs, repeated, "doc_id", "left_anti", "8").unionByName(
        join_notes(docs, repeated, "doc_id", "left_semi", "8").dropDuplicates(["doc_id"])).select(*docs.columns)
