"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected at random to pairs of eight-dimensional blocks, and each block is
decoded to the nearest point of the E8 lattice: the two points name a cell. In every table a
vector also joins the cells next to it, one step to the neighbouring point in either block.
Vectors that meet in a cell are compared by cosine in double precision. A pair counts in the
first of its common cells only, so no list of pairs is kept; cells with many vectors are
compared block by block in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantmap.llm import words
from tenantmap.llm.components import connected_components
from tenantmap.llm.exchange import stored

TABLES = 12
SCALE = 0.55
BLOCK_ROWS = 2000


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps from a lattice point to its neighbours."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    steps += [np.array(s) for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(steps)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    off = x[odd] - point[odd]
    at = np.abs(off).argmax(axis=1)
    point[odd, at] += np.where(off[np.arange(len(odd)), at] >= 0, 1.0, -1.0)
    return point


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of every row."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(units: np.ndarray, tables: int = TABLES, scale: float = SCALE) -> np.ndarray:
    """Cells of every unit vector: in each table its own and one neighbour in either block."""
    n, size = units.shape
    random, steps, out = np.random.default_rng(11), minimal_vectors(), []
    code = lambda point, salt: ((2 * point).astype(np.int64).astype(np.uint64) * salt).sum(axis=1, dtype=np.uint64)
    for table in range(tables):
        sides = []
        for _ in range(2):
            x = units @ (random.standard_normal((size, 8)) * scale)
            salt = random.integers(1, 1 << 63, 8, np.uint64)
            point = nearest_e8(x)
            step = steps[((x - point) @ steps.T).argmax(axis=1)]
            sides.append((code(point, salt), code(point + step, salt)))
        (a, a2), (b, b2) = sides
        out += [words.mix(words.mix(x + np.uint64(table)) + y) for x, y in ((a, b), (a2, b), (a, b2))]
    return np.stack(out, axis=1).view(np.int64) if n else np.zeros((0, 3 * tables), np.int64)


def _hashed(vectors: DataFrame) -> DataFrame:
    """Id, digest, unit vector and cells of every vector with a direction; the others have nulls."""
    names = ["vec_id", "same", "unit", "cells"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list[int]] = {}
            rows = batch.column("embedding").to_pylist()
            for i, row in enumerate(rows):
                if row and None not in row:
                    by_size.setdefault(len(row), []).append(i)
            same, unit, cells = ([None] * len(rows) for _ in range(3))
            for at in by_size.values():
                x = np.array([rows[i] for i in at], np.float64)
                with np.errstate(all="ignore"):
                    x = x / np.abs(x).max(axis=1, keepdims=True)
                    x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
                good = np.isfinite(x).all(axis=1)
                for i, u, c in zip(np.array(at)[good].tolist(), x[good], lattice_cells(x[good])):
                    unit[i], cells[i] = u.tobytes(), c
                    same[i] = xxhash.xxh3_128_digest(unit[i])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(same, pa.binary()), pa.array(unit, pa.binary()), pa.array(cells, pa.list_(pa.int64()))], names)

    return vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), "embedding").mapInArrow(
        run, "vec_id long, same binary, unit binary, cells array<long>")


def _first_meeting(cells: np.ndarray, a: np.ndarray, b: np.ndarray, cell: int) -> np.ndarray:
    """Whether ``cell`` is the smallest that the vectors of each pair share."""
    out = np.zeros(len(a), bool)
    for k in range(0, len(a), 50_000):
        x, y = cells[a[k:k + 50_000]].reshape(-1, TABLES, 3), cells[b[k:k + 50_000]].reshape(-1, TABLES, 3)
        common = (x[:, :, :, None] == y[:, :, None, :]).any(axis=3)
        out[k:k + 50_000] = np.where(common, x, np.iinfo(np.int64).max).min(axis=(1, 2)) == cell
    return out


def _count_links(cell: int, one: int, other: int, part: np.ndarray, units: np.ndarray, copies: np.ndarray, cells: np.ndarray,
                 least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row that count in this cell, and the lowest row it is connected to here."""
    n = len(part)
    links, label, pairs = np.zeros(n, np.int64), np.arange(n), []
    for k in range(0, n, 512):
        a, b = np.nonzero(units[k:k + 512] @ units.T >= least)
        a += k
        new = (a < b) & ((part[a] != part[b]) if one != other else True)
        pairs.append(np.stack([a[new], b[new]]))
    a, b = np.concatenate(pairs, axis=1)
    if len(a):
        first = _first_meeting(cells, a, b, cell)
        np.add.at(links, a[first], copies[b[first]])
        np.add.at(links, b[first], copies[a[first]])
        while True:
            low = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            label = label[label]
            if (label == before).all():
                break
    return links, label


def _links(members: DataFrame, least: float) -> DataFrame:
    names = ["vec", "links", "with"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = [], None

        def solve() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            vec, size = rows.column("vec").to_numpy(), rows.column("unit")[0].as_py()
            units = np.frombuffer(b"".join(rows.column("unit").to_pylist()), np.float64).reshape(len(vec), len(size) // 8)
            cells = rows.column("cells").combine_chunks().flatten().to_numpy().reshape(len(vec), -1)
            links, label = _count_links(*key[:3], rows.column("part").to_numpy(), units, rows.column("copies").to_numpy(), cells, least)
            some = (links > 0) | (label != np.arange(len(vec)))
            return pa.RecordBatch.from_arrays([pa.array(vec[some]), pa.array(links[some]), pa.array(vec[label[some]])], names)

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("cell", "one", "other", "size")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    if held and tuple(keys[a].tolist()) != key:
                        yield solve()
                        held = []
                    key = tuple(keys[a].tolist())
                    held.append(batch.slice(a, b - a))
        if held:
            yield solve()

    return members.mapInArrow(run, "vec long, links long, with long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Links join vectors of one length with at least this cosine. A component is named by its
    smallest vec_id, which is kept. Vectors that are null, zero or hold null or non-finite
    components link with nothing. Reads ``vec_id`` and ``embedding`` only. Equal vectors are
    compared as one and counted as many.
    """
    hashed = stored(_hashed(vectors), "hashed-vectors")
    classes = stored(hashed.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"),
                                                                          F.first("unit").alias("unit"), F.first("cells").alias("cells")), "vector-classes")
    joined = classes.select("vec", F.explode(F.array_distinct("cells")).alias("cell"))
    cells = joined.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell", F.ceil(F.col("n") / BLOCK_ROWS).cast("long").alias("parts"))
    placed = joined.join(cells, "cell").withColumn("part", F.pmod(F.xxhash64("vec"), "parts"))
    # A cell of several parts is compared pair of parts by pair of parts.
    spread = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "cell", "vec", "part", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"))
    members = (spread.join(classes.select("vec", "copies", "unit", "cells", F.length("unit").cast("long").alias("size")), "vec")
               .repartition("cell", "one", "other").sortWithinPartitions("cell", "one", "other", "size"))
    found = stored(_links(members, cosine).groupBy("vec").agg(F.sum("links").alias("links"), F.collect_set("with").alias("with")), "vector-links")
    components = connected_components(found.select(F.col("vec").alias("a"), F.explode("with").alias("b")))
    by_class = (classes.select("same", "vec", "copies").join(found.select("vec", "links"), "vec", "left")
                .join(components.withColumnRenamed("id", "vec"), "vec", "left")
                .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component")))
    component = F.coalesce("component", "vec_id")
    return hashed.select("vec_id", "same").join(by_class, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
