"""Remove passages that occur more than once, by backward extension on a Burrows-Wheeler transform.

Every 200-byte string holds an anchor: the 64-byte gram of least hash in it, which all its
copies share. So only the surroundings of grams that occur twice need an exact comparison,
and surroundings that are equal as a whole are compared once. Spark brings the distinct
surroundings of a gram together, sorted by what follows it: the suffix array of the grams.
The bytes before the suffixes are the transform's column. All intervals are extended
backward by one byte at a time, breadth first: a stable sort by that byte is the step to
the longer suffixes, and their common prefixes follow from minima over the old ones. Where
one reaches the threshold, a repeated string starts. Extension ends where no string of
threshold length can hold the gram.

A common phrase can give one gram more surroundings than a task can hold. Such groups are
divided by longer shared strings first, which loses no repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tenantmap.llm import words
from tenantmap.llm.exchange import join_notes, stored

LENGTH = 200
GRAM = 64
REACH = LENGTH - GRAM  # bytes on either side of a gram that a string holding it can cover
_CHUNK = 1 << 15
_GROUP_ROWS = 20_000


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[:size - width], values[width - size:]) if size < width else values


def find_anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every gram that has the least hash among the grams of some string of threshold length."""
    table = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    window, at, found = REACH + 1, [], []
    for start in range(0, max(0, len(text) - GRAM + 1), _CHUNK):
        first = max(0, start - REACH)
        hashes, size, factor = table[text[first:start + _CHUNK + REACH + GRAM - 1]], 1, 0x9E3779B97F4A7C15
        while size < GRAM:
            hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
            size, factor = 2 * size, factor * factor & 0xFFFFFFFFFFFFFFFF
        hashes = words.mix(hashes)
        if len(hashes) < window:
            continue
        edge = np.zeros(window - 1, np.uint64)
        least = _slide(np.concatenate([edge, _slide(hashes, window, np.minimum), edge]), window, np.maximum)
        here = np.flatnonzero(least == hashes)
        here = here[(here + first >= start) & (here + first < start + _CHUNK)]
        at.append(here + first)
        found.append(hashes[here])
    return (np.concatenate(at), np.concatenate(found)) if at else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _anchors(docs: DataFrame) -> DataFrame:
    """Per anchor: its gram's hash, a hash of its surroundings, document and position."""
    names = ["gram", "around", "doc", "at"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            docs = words.texts(part, "text")
            text, sizes = b"".join(docs), np.array(list(map(len, docs)), np.int64)
            ends = np.cumsum(sizes)
            at, grams = find_anchors(np.frombuffer(text, np.uint8))
            doc = np.searchsorted(ends, at, side="right")
            whole = (at + GRAM <= ends[doc]) & (sizes[doc] >= LENGTH)
            at, grams, doc = at[whole], grams[whole], doc[whole]
            begin = ends[doc] - sizes[doc]
            low, high = np.maximum(at - REACH, begin), np.minimum(at + LENGTH, ends[doc])
            digest = xxhash.xxh3_64_intdigest
            around = np.fromiter((digest(text[a:b], m) for a, b, m in zip(low.tolist(), high.tolist(), (at - low).tolist())), np.uint64, len(at))
            ids = part.column("doc_id").take(pa.array(doc))
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(around.view(np.int64)), ids, pa.array(at - begin)], names)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, "gram long, around long, doc long, at long")


def _surroundings(docs: DataFrame) -> DataFrame:
    """The bytes before (nearest first) and from each wanted gram on. ``wanted``: grams, surroundings and positions of a document."""
    names = ["gram", "around", "before", "behind"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            rows = [(w["gram"], w["around"], text[max(0, w["at"] - REACH):w["at"]][::-1], text[w["at"]:w["at"] + LENGTH])
                    for text, wanted in zip(words.texts(part, "text"), part.column("wanted").to_pylist()) for w in wanted]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names)

    return docs.select("text", "wanted").mapInArrow(run, "gram long, around long, before binary, behind binary")


def _matrix(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(-1, width),
            np.fromiter(map(len, texts), np.int64, len(texts)))


def extend_backward(group: np.ndarray, before: list[bytes], behind: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How far before its gram each row's first and last repeated string start; -1 without one.

    Rows are sorted by group and by ``behind``. Groups are numbered below 65,536.
    """
    n = len(group)
    left, left_size = _matrix(before, REACH)
    right, right_size = _matrix(behind, LENGTH)
    differ = right[1:] != right[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    common = np.minimum(common, np.minimum(right_size[1:], right_size[:-1]))
    # prefix[i]: common prefix of rows i - 1 and i in the present order.
    prefix = np.concatenate([[-1], np.where(group[1:] == group[:-1], common, -1), [-1]])
    rows, group = np.arange(n), group.astype(np.uint16)
    near, far = np.full(n, -1), np.full(n, -1)
    for reach in range(REACH + 1):
        if reach:
            byte = np.where(left_size[rows] >= reach, left[rows, reach - 1], np.uint16(256))
            order = np.argsort(byte, kind="stable")
            order = order[np.argsort(group[rows[order]], kind="stable")]
            same = np.flatnonzero((group[rows[order]][1:] == group[rows[order]][:-1]) & (byte[order][1:] == byte[order][:-1]) & (byte[order][1:] < 256))
            longer = np.full(n + 1, -1)
            if len(same):
                spans = np.stack([order[same] + 1, order[same + 1] + 1], axis=1).ravel()
                longer[same + 1] = np.minimum.reduceat(prefix, spans)[::2] + 1
            rows, prefix = rows[order], longer
        hit = prefix[:n] >= LENGTH
        both = rows[hit | np.append(hit[1:], False)]
        near[both] = np.where(near[both] < 0, reach, near[both])
        far[both] = reach
    return near, far


def _matches(surroundings: DataFrame) -> DataFrame:
    """Surroundings that hold a string repeated in others of the same gram, and the bytes it covers around the gram."""
    names = ["around", "low", "high"]

    def solve(rows: pa.Table) -> pa.RecordBatch:
        gram = rows.column("gram").to_numpy()
        group = np.concatenate([[0], np.cumsum(gram[1:] != gram[:-1])])
        near, far = extend_backward(group, rows.column("before").to_pylist(), rows.column("behind").to_pylist())
        some = far >= 0
        return pa.RecordBatch.from_arrays([pa.array(rows.column("around").to_numpy()[some]), pa.array(-far[some]), pa.array(LENGTH - near[some])], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            gram = batch.column("gram").to_numpy()
            last = int(np.searchsorted(gram, gram[-1]))  # the last gram may go on in the next batch
            if last and sum(b.num_rows for b in held) + last >= _GROUP_ROWS // 4 or last and held and held[-1].column("gram")[-1].as_py() != gram[0]:
                yield solve(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held, batch = [], batch.slice(last)
            held.append(batch)
        if held:
            yield solve(pa.Table.from_batches(held))

    return surroundings.repartition("gram").sortWithinPartitions("gram", "behind").mapInArrow(run, "around long, low long, high long")


def _divided_matches(rows: DataFrame, most: int) -> list[DataFrame]:
    """Matches within groups of any size, found in groups of at most ``most`` surroundings.

    A string of threshold length around a shared string also holds at least half of the
    bytes missing on one side. So the surroundings are grouped anew by those bytes before and
    by those behind, until a group fits or shares a string of threshold length, which is a match.
    """
    rows, missing, found = rows.withColumns({"left": F.lit(0), "right": F.lit(GRAM)}), REACH, []
    while missing:
        step = (missing + 1) // 2
        missing -= step
        sides = []
        for side, text in (("left", "before"), ("right", "behind")):
            longer = rows.withColumn(side, F.col(side) + step).where(F.length(text) >= F.col(side))
            sides.append(longer.withColumn("gram", F.xxhash64("gram", F.lit(side), F.substring(F.col(text), F.lit(1), F.col(side)))))
        rows = stored(sides[0].unionByName(sides[1]), "divided-groups")
        large = stored(rows.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > most).select("gram"), "large-groups")
        found.append(_matches(join_notes(rows, large, "gram", "left_anti", "8").select("gram", "around", "before", "behind")))
        if large.isEmpty():
            return found
        rows = join_notes(rows, large, "gram", "left_semi", "8")
    return [*found, rows.select("around", (-F.col("left")).cast("long").alias("low"), F.col("right").cast("long").alias("high"))]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans as maximal runs in order."""
    out: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


def repeated_spans(docs: DataFrame, most: int = _GROUP_ROWS) -> DataFrame:
    """``doc_id`` and ``spans`` (low, high: half-open byte runs) of all bytes in a string of 200 bytes that also starts elsewhere.

    Only documents with such bytes have a row. Matches never cross documents, and may lie in
    one. Reads ``doc_id`` (unique and not null) and ``text`` only; a null text is empty. No task
    compares more than ``most`` surroundings of one gram.
    """
    anchors = stored(_anchors(docs), "anchors")
    grams = (anchors.groupBy("gram").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("varied"))
             .where("n > 1").select("gram", "varied"))
    shared = stored(anchors.join(grams, "gram"), "shared-anchors")
    kinds = stored(shared.groupBy("around").agg(F.count("*").alias("n"), F.first("varied").alias("varied"),
                                                F.min(F.struct("doc", "at", "gram")).alias("r")), "surroundings")
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")

    def surroundings(some: DataFrame) -> DataFrame:
        wanted = stored(some.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("gram", "around", "at")).alias("wanted")), "wanted")
        return _surroundings(join_notes(texts, wanted, "doc_id", "inner", "16 + 24 * size(wanted)"))

    varied = kinds.where("varied").select("around", "r.*")
    large = stored(varied.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > most).select("gram"), "large-groups")
    if large.isEmpty():
        found = _matches(surroundings(varied))
    else:
        found = _matches(surroundings(join_notes(varied, large, "gram", "left_anti", "8")))
        for more in _divided_matches(surroundings(join_notes(varied, large, "gram", "left_semi", "8")), most):
            found = found.unionByName(more)
    whole = kinds.where("n > 1").select("around", F.lit(-REACH).cast("long").alias("low"), F.lit(LENGTH).cast("long").alias("high"))
    cover = whole.unionByName(found).groupBy("around").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    spans = shared.join(cover, "around").groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct(
        F.greatest(F.col("at") + F.col("low"), F.lit(0)).alias("low"), (F.col("at") + F.col("high")).alias("high"))).alias("spans"))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
        for b in batches:
            merged = [[{"low": x, "high": y} for x, y in merge_spans((s["low"], s["high"]) for s in row)] for row in b.column("spans").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(merged, kind)], ["doc_id", "spans"])

    return stored(spans.mapInArrow(merge, "doc_id long, spans array<struct<low: long, high: long>>"), "spans")


def _cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The text without its spans, and how many runs went."""
    kept, at = [], 0
    for s in spans or ():
        kept.append(text[at:s["low"]])
        at = s["high"]
    return b"".join([*kept, text[at:]]), len(spans or ())


def _with_spans(docs: DataFrame) -> DataFrame:
    spans = repeated_spans(docs)
    return join_notes(docs.withColumn("doc_id", docs["doc_id"].cast("long")), spans.withColumnRenamed("spans", "_spans"), "doc_id", "left", "16 + 16 * size(_spans)")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, its texts without repeated passages; a character that a cut divides goes as a whole.

    Only texts that lose something go to Python.
    """
    @F.arrow_udf(StringType())
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, spans], ["text", "spans"])
        return pa.concat_arrays([pa.array([], pa.string()), *(
            pa.array([_cut(t, s)[0].decode("utf-8", "ignore") if s else None for t, s in zip(words.texts(part, "text"), part.column("spans").to_pylist())], pa.string())
            for part in words.slices([batch], "text"))])

    found = _with_spans(docs)
    # Not deterministic for the planner, which would otherwise cut once more for each filter on the text.
    shorter = cut.asNondeterministic()(F.when(F.col("_spans").isNotNull(), F.col("text")), "_spans")
    return found.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(shorter)).select(*docs.columns)


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document its bytes, the bytes and runs removed, and the SHA-256 digest of what is left."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            texts = words.texts(part, "text")
            cut = [_cut(t, s) for t, s in zip(texts, part.column("_spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in (
                list(map(len, texts)), [len(t) - len(k) for t, (k, _) in zip(texts, cut)], [n for _, n in cut])),
                pa.array([hashlib.sha256(k).hexdigest() for k, _ in cut])], names)

    return _with_spans(docs.select("doc_id", "text")).select("doc_id", "text", "_spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
