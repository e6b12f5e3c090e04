"""Hard negatives by vertical scans that discard candidates after a few dimensions.

Every anchor's positives are the rows of its label with the highest scores. Its hard
negatives are rows of other labels whose score lies in a window given by a positive's score.
Both searches read all rows in blocks. A block's vectors are stored by column, and an anchor
reads the columns in descending order of its own magnitudes, so that partial scores tell much
early. What the unread columns can still add lies between bounds from their least and greatest
values. A candidate that cannot reach the best rows or any window any more leaves the bitmap,
and the scores of those that stay are exact in the end.

Scores are inner products of whole numbers: components are scaled and rounded down first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantmap.llm.exchange import stored

ANCHOR_ROWS = 4096
BLOCK_ROWS = 8192
STEP = 8  # columns read between two looks at the bounds
SCALE = 256
# Vectors up to this squared length, once scaled, have scores that doubles hold exactly.
LONGEST = float(1 << 44)

LEAST_PERCENT, MOST_PERCENT = 30, 90  # of a positive's score
MOST_TASKS = 20_000

Best = tuple[np.ndarray, np.ndarray]  # scores, descending, and ids; equal scores by id
NOTHING: Best = np.zeros(0), np.zeros(0, np.int64)


def _merge(best: Best, scores: np.ndarray, ids: np.ndarray, most: int) -> Best:
    scores, ids = np.append(best[0], scores), np.append(best[1], ids)
    if len(scores) > 4 * most:  # leave out what is below the last place before sorting
        keep = scores >= np.partition(scores, len(scores) - most)[len(scores) - most]
        scores, ids = scores[keep], ids[keep]
    order = np.lexsort((ids, -scores))[:most]
    return scores[order], ids[order]


class Block:
    """Vectors by column, with the range of each column."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, np.ascontiguousarray(vectors.T)
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """Candidates whose score is from ``low`` to ``high``, and their exact scores."""
        size = min(len(anchor), len(self.columns))
        order = np.argsort(-np.abs(anchor[:size]), kind="stable")
        ends = np.stack([anchor[order] * self.least[order], anchor[order] * self.greatest[order]])
        # What the columns from each step on can add at least and at most.
        add_least, add_most = (np.append(np.cumsum(side[::-1])[::-1], 0.0) for side in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(candidates))
        for at in range(0, size, STEP):
            columns = order[at:at + STEP]
            part = self.columns[columns]
            scores = scores + anchor[columns] @ (part if len(candidates) == part.shape[1] else part[:, candidates])
            done = min(at + STEP, size)
            alive = (scores + add_most[done] >= low) & (scores + add_least[done] <= high)
            if not alive.all():
                candidates, scores = candidates[alive], scores[alive]
                if not len(candidates):
                    break
        return candidates, scores


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _windows(anchor: dict) -> list[tuple[int, float, float]]:
    """The score ranges an anchor looks for: any score for its positives, later one range for each positive's score."""
    if anchor["wanted"] is None:
        return [(0, -np.inf, np.inf)]
    return [(score, -(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100) for score in anchor["wanted"]]


def _compare(anchor: dict, block: Block, best: dict[tuple[int, int], Best], most: int) -> None:
    """Take the rows of one block into an anchor's best ones: of its own label, or of others if it has score ranges."""
    same = block.labels == anchor["label"]
    candidates = np.flatnonzero(same & (block.ids != anchor["id"]) if anchor["wanted"] is None else ~same)
    ranges = []
    for score, low, high in _windows(anchor):
        before = best.get((anchor["id"], score), NOTHING)
        ranges.append((score, max(low, before[0][-1]) if len(before[0]) == most else low, high, before))
    candidates, scores = block.scan(anchor["vector"], candidates, min(r[1] for r in ranges), max(r[2] for r in ranges))
    for score, low, high, before in ranges:
        inside = (scores >= low) & (scores <= high)
        if inside.any():
            best[anchor["id"], score] = _merge(before, scores[inside], block.ids[candidates[inside]], most)


def _best_rows(anchors: DataFrame, rows: DataFrame, most: int, tasks: int) -> DataFrame:
    """The ``most`` best rows for every anchor and score range: ``anchor``, ``wanted``, ``id``, ``score``.

    Anchors and rows meet where ``block`` and ``part`` agree. A task holds one block of anchors
    and passes the rows by, so its memory does not depend on their number.
    """
    names = ["anchor", "wanted", "id", "score"]

    def output(best: dict[tuple[int, int], Best]) -> Iterator[pa.RecordBatch]:
        if best:
            keys, sizes = np.array(list(best), np.int64), [len(ids) for _, ids in best.values()]
            scores, ids = (np.concatenate(side) for side in zip(*best.values()))
            columns = [*np.repeat(keys, sizes, axis=0).T, ids, scores.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, best = None, [], {}
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("block", "part", "kind")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if tuple(keys[a, :2]) != key:
                    yield from output(best)
                    key, held, best = tuple(keys[a, :2]), [], {}
                piece = batch.slice(a, b - a)
                ids, labels, vectors = piece.column("id").to_numpy(), piece.column("label").to_numpy(), _matrix(piece.column("vector"))
                if keys[a, 2]:
                    block = Block(ids, labels, vectors)
                    for anchor in held:
                        _compare(anchor, block, best, most)
                else:
                    held += [{"id": i, "label": x, "vector": v, "wanted": w} for i, x, v, w in
                             zip(ids.tolist(), labels.tolist(), vectors, piece.column("wanted").to_pylist())]
        yield from output(best)

    columns = ["block", "part", "kind", "id", "label", "vector", "wanted"]
    both = (anchors.withColumn("kind", F.lit(0)).select(*columns)
            .unionByName(rows.withColumns({"kind": F.lit(1), "wanted": F.lit(None).cast("array<long>")}).select(*columns)))
    found = both.repartition(tasks, "block", "part").sortWithinPartitions("block", "part", "kind").mapInArrow(
        run, "anchor long, wanted long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "wanted").orderBy(F.desc("score"), "id"))
    return stored(found.withColumn("rank", place).where(F.col("rank") <= most), "best-rows")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 10) -> DataFrame:
    """The hard negatives for each positive of every anchor, best first.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` turns the id column
    into the condition that chooses the anchors.
    A score is the inner product of two vectors of whole numbers, ``floor(256 * x)``. Positives
    are the anchor's best rows of its own label. For each of them the best rows of other labels
    with 0.3 to 0.9 times its score are returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Equal scores are in the order of vec_id.

    Rows take no part if their id, label, vector or a component is null or not finite, or if
    the vector is longer than 16,384. A vector shorter than others counts as if it ended in
    zeros. Of rows that share an id the least one by label and vector counts. An anchor
    without positives, or a positive without negatives, has no row.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = stored(vectors.select(vectors["vec_id"].cast("long").alias("id"), vectors["label"].cast("long").alias("label"), "embedding")
                  .where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
                  .groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("r")).select("id", "r.*")
                  .where(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x) < LONGEST), "scaled-vectors")
    chosen = rows.where(is_anchor(F.col("id")))
    n_rows, n_anchors = rows.count(), chosen.count()
    blocks = -(-n_anchors // ANCHOR_ROWS) or 1
    parts = min(-(-n_rows // BLOCK_ROWS) or 1, -(-MOST_TASKS // blocks))
    tasks = min(2 * blocks * parts, MOST_TASKS)

    def spread(df: DataFrame, column: str, blocks: Column | int) -> DataFrame:
        """Copy each row to every block or part."""
        return df.withColumn(column, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks).cast("long") - 1)))

    part, block = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in (parts, blocks))
    # Positives: anchors meet only the rows of their own label, in as many blocks as the label needs.
    labels = chosen.groupBy("label").agg(F.ceil(F.count("*") / ANCHOR_ROWS).alias("blocks"))
    own = lambda df: df.withColumn("block", F.xxhash64("label", "block"))
    first = _best_rows(own(spread(chosen.join(labels, "label").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")), "part", parts))
                       .withColumn("wanted", F.lit(None).cast("array<long>")),
                       own(spread(rows.join(labels, "label"), "block", F.col("blocks")).withColumn("part", part)), positives, tasks)
    scores = first.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("wanted"))
    found = _best_rows(spread(chosen.join(scores, "id").withColumn("block", block), "part", parts),
                       spread(rows, "block", blocks).withColumn("part", part), negatives, tasks)
    pairs = first.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("wanted"))
    return pairs.join(found, ["anchor", "wanted"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("wanted").alias("positive_score"), F.col("score").alias("negative_score"))
