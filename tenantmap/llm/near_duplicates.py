"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

A document is the set of its word shingles. Documents with equal sets form one class from
the start. Minima of hash permutations fill bands; classes that share a band value are
candidates. An odd sketch (the samples folded into a bitmap of parities) estimates the
similarity of a candidate pair from the population count of an XOR, and pairs that can
reach the limit are confirmed on their full shingle sets.

Only connection matters, so a bucket is not expanded into pairs. First every document is
compared with one leader of all its buckets, then with another leader in each bucket where
the two are not connected yet, and then only members outside the bucket's largest component
are compared with those of other components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantmap.llm import words
from tenantmap.llm.components import connected_components
from tenantmap.llm.exchange import join_notes, stored
from tenantmap.session import materialize

BANDS, BAND_ROWS = 32, 5
# Samples and bits of the odd sketch; the bands use the first samples.
SAMPLES, SKETCH_BITS = 640, 2048
# Standard deviations by which an estimate may fall short of the limit and still be confirmed.
MARGIN = 3


def shingle_sets(docs: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text, with A-Z in lower case.

    Fewer words than ``width`` make one shingle of all of them; no words make none.
    """
    codes, counts, distinct = words.number_words([d.lower() for d in docs])
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[codes]
    grams, out = words.window_hashes(hashes, width), []
    for at, n in zip(words.starts(counts).tolist(), counts.tolist()):
        if n >= width:
            out.append(np.unique(grams[at:at + n - width + 1]))
        else:
            out.append(words.window_hashes(np.append(hashes[at:at + n], np.uint64(n)), n + 1) if n else np.zeros(0, np.uint64))
    return out


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20_240_501)
    n = SAMPLES
    return random.integers(0, 1 << 32, n, np.uint32), random.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1)


def minima(shingles: np.ndarray, flips: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest permuted hash of a set for every permutation."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    best = np.full(len(flips), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 64):
        np.minimum(best, ((short[i:i + 64] ^ flips) * factors).min(axis=0), out=best)
    return best


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples, as signed 64-bit words."""
    at = words.mix(samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    return np.packbits((np.bincount(at.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document: shingles, digest of the set (null if empty), band values and odd sketch."""
    names = ["doc_id", "n_shingles", "same", "bands", "sketch"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips, factors = _permutations()
        salt = (np.arange(BANDS, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        for part in words.slices(batches, "text"):
            rows = []
            for doc, found in zip(part.column("doc_id").to_pylist(), shingle_sets(words.texts(part, "text"), width)):
                if not len(found):
                    rows.append((doc, 0, None, [], []))
                    continue
                low = minima(found, flips, factors)
                band = salt.copy()
                for column in low[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T:
                    band = words.mix(band + column)
                rows.append((doc, len(found), xxhash.xxh3_128_digest(found.tobytes()), band.view(np.int64), odd_sketch(low)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())))], names)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, same binary, bands array<long>, sketch array<long>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(words.texts(part, "text"), width)]
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(sets, pa.list_(pa.int64()))], ["doc", "shingles"])

    return docs.select("doc", "text").mapInArrow(run, "doc long, shingles array<long>")


def _may_link(one: Column, other: Column, percent: int) -> Column:
    """Whether two odd sketches differ in few enough bits for the similarity limit."""
    samples, limit = SAMPLES, percent / 100
    # At the limit: parity flips from differing samples, the odd bits they leave, and the spread of both.
    flips, kept = 2 * samples * (1 - limit), float(np.exp(-4 * samples * (1 - limit) / SKETCH_BITS))
    odd = SKETCH_BITS / 2 * (1 - kept)
    spread = (4 * samples * limit * (1 - limit) * kept ** 2 + flips * flips / SKETCH_BITS) ** 0.5
    differ = F.aggregate(F.zip_with(one, other, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda s, x: s + x)
    return differ <= float(odd + MARGIN * spread)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose full shingle sets reach the similarity limit."""
    side = lambda x: sets.select(F.col("doc").alias(x), F.col("shingles").alias(f"{x}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.select("a", "b").distinct().join(side("a"), "a").join(side("b"), "b")
            .where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b"))


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs ``a, b`` whose sketches allow the similarity. Sketches are large, so they are joined to pairs and not to buckets."""
    side = lambda x: sketches.select(F.col("doc").alias(x), F.col("sketch").alias(f"{x}_sketch"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_may_link(F.col("a_sketch"), F.col("b_sketch"), percent))


def _leaders(members: DataFrame) -> DataFrame:
    """Every document with the leader of its buckets that meets most others: one pair a document, however many buckets the two share."""
    first = members.groupBy("bucket").agg(F.min(F.struct((-F.col("met")).alias("order"), F.col("doc").alias("b"))).alias("lead"))
    return (members.select("bucket", F.col("doc").alias("a")).join(first, "bucket").where(F.col("a") != F.col("lead.b"))
            .groupBy("a").agg(F.min("lead").alias("lead")).select("a", "lead.b"))


def _side(members: DataFrame, name: str, *more: str) -> DataFrame:
    """Bucket members as one side of a pair: ``name`` is the document, and prefixes the other columns."""
    return members.select("bucket", F.col("doc").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("component", *more)))


def _stars(members: DataFrame) -> DataFrame:
    """The members of each bucket with one of them, where the two are not connected yet."""
    first = F.min(F.struct(F.xxhash64("doc").alias("order"), "doc", "component"))
    leaders = members.groupBy("bucket").agg(first.alias("r")).select("bucket", "r.*")
    return _side(members, "a").join(_side(leaders, "b"), "bucket").where("a_component <> b_component")


def _rest(members: DataFrame, bands: DataFrame) -> DataFrame:
    """Every pair of a bucket that is not connected yet, once: in the first band that the two share.

    Both sides of the join work out the largest component, so equal sizes are told apart by id.
    There can be many pairs, so each side brings its sketch, but only for buckets that need it.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    members = members.join(split, "bucket").join(bands, "doc")
    return (_side(members, "a", "main", "bands", "sketch").join(_side(members.where("component <> main"), "b", "bands", "sketch"), "bucket")
            .where("a_component <> b_component and (a_component = a_main or a < b)")
            .where(F.get(F.array_intersect("a_bands", "b_bands"), F.lit(0)) == F.col("bucket")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable by links) and ``kept`` (the doc_id is that one).

    Documents link if 100 * shared shingles >= ``percent`` * shingles of both. Reads
    ``doc_id`` and ``text`` only. Null and wordless texts link with nothing. Rows that
    repeat a doc_id get one result each.
    """
    signed = materialize(signatures(docs, width))
    classes = materialize(signed.where("same is not null").groupBy("same").agg(
        F.min(F.struct("doc_id", "bands", "sketch")).alias("r")).select("same", F.col("r.doc_id").alias("doc"), "r.bands", "r.sketch"))
    banded = classes.select("doc", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared, "bucket"), "buckets")
    # The document that meets most others is the likely origin of its copies, and leads its buckets first.
    wanted = stored(members.groupBy("doc").agg(F.sum("n").alias("met")), "candidates")
    sketches = stored(join_notes(classes.select("doc", "bands", "sketch"), wanted.select("doc"), "doc", "inner", "8"), "sketches")
    texts = docs.select(docs["doc_id"].cast("long").alias("doc"), "text")
    sets = stored(_full_sets(join_notes(texts, wanted.select("doc"), "doc", "inner", "8"), width), "shingles")
    labels = None
    for turn in ("leaders", "stars", "rest"):
        if labels is None:
            pairs = _likely(_leaders(join_notes(members, wanted, "doc", "inner", "16")), sketches, percent)
        else:
            open_ = join_notes(members.select("bucket", "doc"), labels, "doc", "left", "16").withColumn("component", F.coalesce("component", "doc"))
            if turn == "stars":
                pairs = _likely(_stars(open_), sketches, percent)
            else:
                pairs = _rest(open_, sketches).where(_may_link(F.col("a_sketch"), F.col("b_sketch"), percent))
        new = materialize(_confirmed(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), sets, percent))
        if labels is not None:
            if new.isEmpty():
                continue
            # A link to the smallest id stands for all earlier links of a document.
            new = new.unionByName(labels.where("doc <> component").select(F.col("doc").alias("a"), F.col("component").alias("b")))
        labels = connected_components(new).withColumnRenamed("id", "doc")
    classes = classes.select("same", "doc").join(labels, "doc", "left").select("same", F.coalesce("component", "doc").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "same").join(classes, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def keep_first(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest id of its component, with all their columns.

    Takes unique ids; a document without one is kept.
    """
    gone = stored(near_duplicates(docs, width, percent).where("not kept").select("doc_id"), "near-duplicates")
    return join_notes(docs, gone, "doc_id", "left_anti", "8")
