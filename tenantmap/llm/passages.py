"""Remove passages of whole words that occurred before, by seeds and their extension.

Winnowing keeps one gram of eight words (the one of least hash) from every run of twenty,
so each run of twenty words and all its copies keep the same gram at the same place. These
grams are the seeds. Seeds of one gram are joined and extended both ways, up to the twelve
words that are missing for the threshold. Seeds whose surroundings agree as a whole are
extended as one: all but the first of them repeat an earlier passage. Where seeds of a gram
have different surroundings, the first seed of each kind is extended by every split of the
missing words, and is a repeat as far as an earlier seed extends to the same words.
Overlapping repeats make up the maximal ones, which are cut.

No pairs of seeds are built: sorting brings each next to its equals. A gram with more seeds
than a task should hold is divided by what they extend to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantmap.llm import words
from tenantmap.llm.exchange import join_counted, join_notes, stored
from tenantmap.llm.repeats import merge_spans

LENGTH = 20
GRAM = 8
REACH = LENGTH - GRAM  # words on either side of a gram that a run of threshold length can cover
GROUP_ROWS = 20_000
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _spaced_words(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with room between documents, and each document's first place and number of words.

    The hash 0 fills the room, which is wide enough that nothing reaches from one document to another.
    """
    codes, counts, distinct = words.number_words(docs)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[codes]
    first = words.starts(counts + LENGTH) + LENGTH
    out = np.zeros(int((counts + LENGTH).sum()) + 2 * LENGTH, np.uint64)
    out[np.arange(len(hashes)) + np.repeat(first - words.starts(counts), counts)] = hashes
    return out, first, counts


def _runs(first: np.ndarray, counts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Whether a run of ``width`` words of one document starts at each place."""
    edges = np.zeros(size + 1, np.int64)
    fits = counts >= width
    edges[first[fits]] += 1
    edges[(first + counts - width + 1)[fits]] -= 1
    return np.cumsum(edges)[:size] > 0


def find_seeds(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are the least ones of some run of threshold length."""
    grams = words.window_hashes(hashes, GRAM)
    grams = np.where(_runs(first, counts, GRAM, len(grams)), grams, _NONE)
    least = sliding_window_view(np.append(grams, np.full(REACH, _NONE)), REACH + 1).min(axis=1)
    least = np.where(_runs(first, counts, LENGTH, len(grams)), least, np.uint64(0))
    # The greatest of these minima over all runs that hold a gram equals it just if it is one of them.
    best = sliding_window_view(np.append(np.zeros(REACH, np.uint64), least), REACH + 1).max(axis=1)
    at = np.flatnonzero((best == grams) & (grams != _NONE))
    return at, grams[at]


def _seeds(docs: DataFrame) -> DataFrame:
    """Per seed: its gram's hash, a hash of its surroundings, document and position."""
    names = ["gram", "around", "doc", "at"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            hashes, first, counts = _spaced_words(words.texts(part, "text"))
            at, grams = find_seeds(hashes, first, counts)
            around = words.window_hashes(hashes, LENGTH + REACH)[at - REACH]
            doc = np.searchsorted(first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(around.view(np.int64)),
                                              part.column("doc_id").take(pa.array(doc)), pa.array(at - first[doc])], names)

    return _texts(docs).mapInArrow(run, "gram long, around long, doc long, at long")


def _extensions(texts: DataFrame) -> DataFrame:
    """The ``wanted`` seeds with all runs of threshold length around them.

    Run ``k`` of a seed starts ``k`` words before it. Its hash is 0 if it doesn't fit the document.
    """
    names = ["gram", "kinds", "doc", "at", "runs"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            hashes, first, counts = _spaced_words(words.texts(part, "text"))
            wanted = part.column("wanted")
            doc = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
            seeds = wanted.flatten()
            at, kinds = seeds.field("at").to_numpy(), seeds.field("kinds")
            start = at[:, None] - np.arange(REACH + 1)
            fits = (start >= 0) & (start + LENGTH <= counts[doc][:, None])
            runs = np.where(fits, words.window_hashes(hashes, LENGTH)[first[doc][:, None] + np.where(fits, start, 0)], np.uint64(0))
            lists = pa.ListArray.from_arrays(np.arange(0, runs.size + 1, REACH + 1, dtype=np.int32), runs.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(words.window_hashes(hashes, GRAM)[first[doc] + at].view(np.int64)), kinds,
                                              part.column("doc_id").take(pa.array(doc)), pa.array(at), lists], names)

    return texts.select("doc_id", "text", "wanted").mapInArrow(run, "gram long, kinds long, doc long, at long, runs array<long>")


def later_runs(gram: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which runs an earlier row of the same gram has at the same place. Rows are sorted by gram, then from first to last."""
    later = np.zeros(runs.shape, bool)
    for k in range(runs.shape[1]):
        order = np.lexsort((runs[:, k], gram))  # keeps the order of equal ones
        same = (runs[order[1:], k] == runs[order[:-1], k]) & (gram[order[1:]] == gram[order[:-1]])
        later[order[1:], k] = same & (runs[order[1:], k] != 0)
    return later


def _later_in_groups(seeds: DataFrame) -> DataFrame:
    """``doc``, ``low`` and ``high``: what repeated runs cover around each seed, with all seeds of a gram in one task."""
    names = ["doc", "low", "high"]

    def solve(rows: pa.Table) -> pa.RecordBatch:
        doc, at, gram = (rows.column(c).to_numpy() for c in ("doc", "at", "gram"))
        later = later_runs(gram, rows.column("runs").combine_chunks().flatten().to_numpy().reshape(len(at), REACH + 1))
        some = later.any(axis=1)
        farthest, nearest = REACH - later[some, ::-1].argmax(axis=1), later[some].argmax(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(doc[some]), pa.array(at[some] - farthest), pa.array(at[some] - nearest + LENGTH)], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            gram = batch.column("gram").to_numpy()
            last = int(np.searchsorted(gram, gram[-1]))  # the last gram may go on in the next batch
            if last:
                yield solve(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held, batch = [], batch.slice(last)
            elif held and held[-1].column("gram")[-1].as_py() != gram[0]:
                yield solve(pa.Table.from_batches(held))
                held = []
            held.append(batch)
        if held:
            yield solve(pa.Table.from_batches(held))

    return seeds.repartition("gram").sortWithinPartitions("gram", "doc", "at").mapInArrow(run, "doc long, low long, high long")


def _later_by_run(seeds: DataFrame) -> DataFrame:
    """The same for grams with too many seeds for one task: their runs are spread one by one."""
    runs = stored(seeds.select("gram", "doc", "at", F.posexplode("runs").alias("k", "run")).where("run <> 0")
                  .select("gram", "run", "doc", (F.col("at") - F.col("k")).alias("start")), "spread-runs")
    place = F.struct("doc", "start")
    firsts = stored(runs.groupBy("gram", "run").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1"), "repeated-runs")
    return join_counted(runs, firsts, ["gram", "run"]).where(place > F.col("first")).select(
        "doc", F.col("start").alias("low"), (F.col("start") + LENGTH).alias("high"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))


def earlier_repeats(docs: DataFrame, most: int = GROUP_ROWS) -> DataFrame:
    """``doc_id`` and ``spans`` (low, high: half-open runs of words) of all runs of twenty words that start earlier too.

    Earlier is in a document of smaller doc_id, or before in the same one. Words are runs of
    characters other than ASCII white space. Only documents with such runs have a row. A null
    text has no words. Rows without a doc_id are left out; rows that share one must be copies
    of each other and count once. No task compares more than ``most`` seeds of one gram.
    """
    texts = _texts(docs).where("doc_id is not null")
    seeds = stored(_seeds(texts), "seeds")
    often = stored(seeds.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "common-grams")
    seeds = stored(join_counted(seeds, often, ["gram"]), "common-seeds")
    kinds = stored(seeds.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("first")), "seed-kinds")
    copies = join_counted(seeds, stored(kinds.where("n > 1"), "repeated-seeds"), ["gram", "around"]).where(F.struct("doc", "at") > F.col("first"))
    # A seed's surroundings may end with the document; the cut is made where there are words.
    found = copies.select("doc", F.greatest(F.col("at") - REACH, F.lit(0)).alias("low"), (F.col("at") + LENGTH).alias("high"))

    varied = stored(kinds.groupBy("gram").agg(F.count("*").alias("n"), F.count("*").alias("kinds")).where("n > 1"), "varied-grams")
    wanted = stored(join_counted(kinds.drop("n"), varied, ["gram"]).groupBy(F.col("first.doc").alias("doc_id"))
                    .agg(F.collect_list(F.struct("first.at", "kinds")).alias("wanted")), "wanted-seeds")
    extended = stored(_extensions(join_notes(texts, wanted, "doc_id", "inner", "16 + 16 * size(wanted)")), "extended-seeds")
    found = (found.unionByName(_later_in_groups(extended.where(F.col("kinds") <= most)))
             .unionByName(_later_by_run(extended.where(F.col("kinds") > most))))
    spans = found.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_set(F.struct("low", "high")).alias("spans"))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
        for b in batches:
            merged = [[{"low": x, "high": y} for x, y in merge_spans((s["low"], s["high"]) for s in row)] for row in b.column("spans").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(merged, kind)], ["doc_id", "spans"])

    return stored(spans.mapInArrow(merge, "doc_id long, spans array<struct<low: long, high: long>>"), "repeats")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.

    Removed is every word in a run of twenty that starts earlier too, see :func:`earlier_repeats`.
    Runs are judged on the given texts, not on what is left of them. A null text gives an
    empty one. Reads ``doc_id`` and ``text`` only.
    """
    names = ["doc_id", "n_words", "n_removed", "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            rows = []
            for text, spans in zip(words.texts(part, "text"), part.column("spans")):
                found = text.split()
                if spans.is_valid:
                    edges = np.zeros(len(found) + LENGTH + 1, np.int64)
                    np.add.at(edges, spans.values.field("low").to_numpy(), 1)
                    np.add.at(edges, spans.values.field("high").to_numpy(), -1)
                    kept = [found[i] for i in np.flatnonzero(np.cumsum(edges)[:len(found)] == 0)]
                else:
                    kept = found
                rows.append((len(found), len(found) - len(kept), b" ".join(kept)))
            columns = map(pa.array, zip(*rows), (pa.int64(), pa.int64(), pa.binary()))
            n_words, n_removed, text = columns
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), n_words, n_removed, text.cast(pa.string())], names)

    return join_notes(_texts(docs), earlier_repeats(docs), "doc_id", "left", "16 + 16 * size(spans)").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, text string")


def removal_report(docs: DataFrame) -> DataFrame:
    """The result of :func:`cut_repeats` with the SHA-256 digest of the kept text instead of the text."""
    return cut_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
