"""Pack tokenized documents into as few fixed-size sequences as possible.

Documents are cut only if they exceed a sequence. The histogram of piece lengths (at most
one entry per length, so it is small whatever the data) defines a configuration program:
a configuration is a set of lengths that fits a sequence, and every length must be covered
as often as it occurs. Multiplicative weights solve it: each round prices the lengths, a
knapsack over the capacity finds the best configuration of the pieces left, and the lengths
it covers lose weight. Its use is rounded to whole sequences at once, so the next round
solves the program for what remains, until nothing does. Spark numbers the pieces of each
length and looks up their sequence and offset by that number.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantmap.llm import bpe, words
from tenantmap.session import materialize

CAPACITY = 4096
END_ID = 1
# One configuration takes at most this part of all sequences before lengths are priced anew.
ROUNDS = 120
# Lengths that a knapsack chooses from, spread over all that are left.
CHOICE = 40
LEARNING_RATE = 0.02
# How much more a full-length piece is worth per token than the shortest. Short ones fill gaps at the end.
LONG_FIRST = 0.02

Plan = list[tuple[dict[int, int], int]]  # a configuration (length -> pieces) and how often it is used


def best_configuration(sizes: np.ndarray, prices: np.ndarray, left: np.ndarray, capacity: int) -> Counter:
    """The knapsack that fits ``capacity`` with the highest total price and at most ``left`` pieces of each size."""
    value, bundles = np.zeros(capacity + 1), []
    for size, price, n in zip(sizes.tolist(), prices.tolist(), np.minimum(left, capacity // sizes).tolist()):
        pieces = 1
        while n:  # bundles of 1, 2, 4, ... pieces make up any number up to n
            pieces = min(pieces, n)
            room = pieces * size
            more = value[:capacity + 1 - room] + pieces * price
            bundles.append((size, pieces, room, more > value[room:]))
            np.maximum(more, value[room:], out=value[room:])
            n, pieces = n - pieces, 2 * pieces
    out, free = Counter(), capacity
    for size, pieces, room, better in reversed(bundles):
        if free >= room and better[free - room]:
            out[size] += pieces
            free -= room
    return out


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY, rounds: int = ROUNDS) -> Plan:
    """Configurations with whole uses that hold every piece exactly once. ``counts`` is indexed by length.

    A round uses up a length or takes its full part of the sequences, so the plan has at most
    about as many entries as there are lengths and rounds, however many pieces there are.
    """
    left, lengths, plan = counts.astype(np.int64).copy(), np.arange(len(counts)), []
    part = max(1, int((left * lengths).sum()) // (capacity * rounds))
    price = lengths * (1 + LONG_FIRST * lengths / capacity)
    while left.any():
        sizes = np.flatnonzero(left)
        sizes = sizes[np.unique(np.linspace(0, len(sizes) - 1, min(CHOICE, len(sizes))).astype(int))]
        config = best_configuration(sizes, price[sizes], left[sizes], capacity)
        times = min(part, *(int(left[s]) // n for s, n in config.items()))
        plan.append((dict(config), times))
        for s, n in config.items():
            left[s] -= n * times
            price[s] *= np.exp(-LEARNING_RATE * n * times / counts[s])
    return plan


def _slots(plan: Plan) -> list[tuple[int, int, int, int, int, int]]:
    """Per length and configuration: first and last piece number, first sequence, pieces in each, offset of the first."""
    out, taken, sequence = [], Counter(), 0
    for config, times in plan:
        offset = 0
        for size, n in sorted(config.items(), reverse=True):
            out.append((size, taken[size], taken[size] + n * times - 1, sequence, n, offset))
            taken[size] += n * times
            offset += n * size
        sequence += times
    return out


def _pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    definition = bpe.shared_definition(docs, tokenizer_file)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"] + ["ids"] * keep_ids

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, numbers, task = bpe.codec(definition.value), Counter(), TaskContext.get().partitionId()
        tail = end_id.to_bytes(4, "little")
        for part in words.slices(batches, "text"):
            rows = []
            for doc, ids in zip(part.column("doc_id").to_pylist(), codec.encode([t or "" for t in part.column("text").to_pylist()])):
                ids += tail
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    size = len(piece) // 4
                    rows.append((doc, k, at // 4, size, zlib.crc32(piece), task, numbers[size], piece)[:len(names)])
                    numbers[size] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()))], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long" + ", ids binary" * keep_ids
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document with its sequence and offset there.

    Every document ends in ``end_id``; a null or empty text is that id alone. ``keep_ids``
    adds the piece's ids (binary, little-endian unsigned 32-bit). Reads ``doc_id`` and
    ``text`` only; repeated rows are packed each for itself. An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = materialize(_pieces(docs, tokenizer_file, capacity, end_id, keep_ids))
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length at most
        counts[row["length"]] = row["n"]
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    # Bounded by the lengths times the lengths in one configuration, whatever the data.
    slots = F.broadcast(spark.createDataFrame(_slots(plan_sequences(counts, capacity)),
                                              "length long, first long, last long, sequence long, each long, at long"))
    numbered = pieces.join(before, ["length", "part"]).withColumn("number", F.col("number") + F.col("before"))
    placed = numbered.join(slots, (numbered["length"] == slots["length"]) & F.col("number").between(F.col("first"), F.col("last")))
    within = F.col("number") - F.col("first")
    return placed.select(
        "doc_id", "piece", "start", numbered["length"], "ids_crc32",
        (F.col("sequence") + F.floor(within / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + within % F.col("each") * numbered["length"]).cast("long").alias("offset"),
        *(["ids"] if keep_ids else []))
