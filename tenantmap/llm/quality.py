"""Quality rules: reject repetitive or incompressible text by zstandard compression bands.

Natural prose compresses to a stable share of its size that depends on length. A document
is compressed as a whole and in fixed chunks; each ratio (compressed size / size) must lie
in the band of its length. Text below the band repeats itself, text above it is noise.
UTF-8 spends up to four bytes on a character, and all but the last hardly vary, which looks
like repetition. So the lower limits hold for a form with one byte for each frequent
character, in which an alphabet's place in Unicode makes no difference.

How far good text compresses also depends on the corpus. Where documents are labelled, the
lower limits come from them: a curve through the ratios of good documents by length, less
three standard deviations. The general limits hold for lengths without labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

from tenantmap.llm import words

# Size in bytes up to which a band holds, its lowest accepted ratio in the short form and its highest in UTF-8.
# The lowest lie below 95 % or more of all pieces of licences, manuals and program messages in Latin, Greek, Cyrillic, Hebrew,
# Arabic, Indic, Thai, Georgian, Korean, Japanese and Chinese script.
BANDS = ((64, 0.60, 1.50), (128, 0.55, 1.30), (256, 0.44, 1.05), (512, 0.36, 0.85), (1024, 0.35, 0.78),
         (2048, 0.33, 0.72), (8192, 0.30, 0.68), (32768, 0.28, 0.65), (1 << 62, 0.25, 0.65))
# Good documents that the curve is fitted on at most, and at least for a curve to be used.
MOST_LABELLED, LEAST_LABELLED = 20_000, 50
DEVIATIONS = 3.0
CHUNK_CHARS = 4096
# Characters beyond ASCII that get one byte; others get two, of which the first is one of the bytes left.
SHORT = 96
BAD_CHUNK_SHARE = 0.5
LEVEL = 3
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\v\f"

REPORT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ratio double, bad_chunks long, n_chunks long")


def short_form(text: str) -> bytes:
    """One byte for ASCII and for the text's most frequent other characters, two for the rest."""
    if text.isascii():
        return text.encode()
    distinct, place, counts = np.unique(np.frombuffer(text.encode("utf-32-le"), "<u4"), return_inverse=True, return_counts=True)
    others = np.flatnonzero(distinct > 127)
    others = others[np.argsort(-counts[others], kind="stable")]
    first, second = distinct.astype(np.int64), np.full(len(distinct), -1)
    rare = np.arange(len(others) - SHORT) if len(others) > SHORT else np.zeros(0, np.int64)
    first[others[:SHORT]] = 128 + np.arange(min(SHORT, len(others)))
    first[others[SHORT:]], second[others[SHORT:]] = 128 + SHORT + (rare >> 8) % (128 - SHORT), rare & 255
    pairs = np.stack([first[place], second[place]], axis=1).ravel()
    return pairs[pairs >= 0].astype(np.uint8).tobytes()


def _limits(size: int) -> tuple[float, float]:
    return next((low, high) for most, low, high in BANDS if size <= most)


@dataclass(frozen=True)
class Curve:
    """Lowest accepted ratio for sizes from ``smallest`` to ``largest``: a parabola in logarithms."""

    terms: tuple[float, float, float]
    smallest: int
    largest: int

    def lowest(self, size: int) -> float:
        if not self.smallest <= size <= self.largest:
            return _limits(size)[0]
        x, (a, b, c) = math.log2(size), self.terms
        return 2 ** ((a * x + b) * x + c)


def fit_curve(sizes: np.ndarray, ratios: np.ndarray) -> Curve | None:
    """The curve below the ratios of good documents; None for too few of them.

    A second fit leaves out those far from the first, which labels may have wrong.
    """
    if len(sizes) < LEAST_LABELLED or len(np.unique(sizes)) < 3:
        return None
    x, y = np.log2(sizes), np.log2(ratios)
    near = np.ones(len(x), bool)
    for _ in range(2):
        terms = np.polyfit(x[near], y[near], 2)
        off = y - np.polyval(terms, x)
        spread = off[near].std()
        near = np.abs(off) <= 4 * spread
    terms[2] -= DEVIATIONS * spread
    return Curve(tuple(map(float, terms)), int(sizes[near].min()), int(sizes[near].max()))


def _measured(text: str, packer: zstandard.ZstdCompressor, curve: Curve | None) -> tuple[float, bool]:
    """Ratio of the short form, and whether the text is neither repetitive nor noise."""
    full, short = text.encode(), short_form(text)
    ratio = len(packer.compress(short)) / len(short)
    top = ratio if full == short else len(packer.compress(full)) / len(full)
    lowest = curve.lowest(len(short)) if curve else _limits(len(short))[0]
    return ratio, lowest <= ratio and top <= _limits(len(full))[1]


def compression(text: str, packer: zstandard.ZstdCompressor, curve: Curve | None = None) -> tuple[float, int, int, bool]:
    """Whole-text ratio, chunks out of their band, chunks, and whether the text passes."""
    if not text:
        return 0.0, 0, 0, False
    ratio, passed = _measured(text, packer, curve)
    chunks = [text[i:i + CHUNK_CHARS] for i in range(0, len(text), CHUNK_CHARS)]
    if len(chunks) > 1 and len(chunks[-1]) < CHUNK_CHARS // 2:
        chunks[-2:] = [chunks[-2] + chunks[-1]]
    bad = int(not passed) if len(chunks) == 1 else sum(not _measured(c, packer, curve)[1] for c in chunks)
    return ratio, bad, len(chunks), passed and bad <= BAD_CHUNK_SHARE * len(chunks)


def repeated_words(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document, words that lie in a five-word window found twice or more in it."""
    hashes = words.window_hashes(codes.astype(np.uint64), WINDOW)
    if not len(hashes):
        return np.zeros(len(counts), np.int64)
    doc = np.repeat(np.arange(len(counts)), counts)
    whole = doc[:len(hashes)] == doc[WINDOW - 1:]
    at = np.flatnonzero(whole)
    keys = words.mix(hashes[at] + doc[at].astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edge, at[twice], 1)
    np.add.at(edge, at[twice] + WINDOW, -1)
    covered = np.cumsum(edge[:-1]) > 0
    return np.bincount(doc[covered], minlength=len(counts))


def judge(docs: list[bytes], curve: Curve | None = None) -> dict[str, list]:
    """All figures and both verdicts for a list of texts."""
    packer = zstandard.ZstdCompressor(level=LEVEL)
    codes, counts, _ = words.number_words(docs)
    repeats = repeated_words(codes, counts)
    out: dict[str, list] = {k: [] for k in ("word_chars", "n_symbols", "n_dup_lines", "ratio", "bad_chunks", "n_chunks", "passed")}
    for raw in docs:
        text = raw.decode("utf-8", "replace")
        lines = [x for x in text.split("\n") if x.strip(SPACES)]
        ratio, bad, chunks, passed = compression(text, packer, curve)
        for k, v in (("word_chars", len(text) - sum(map(text.count, SPACES))), ("n_symbols", sum(map(text.count, SYMBOLS))),
                     ("n_dup_lines", len(lines) - len(set(lines))), ("ratio", ratio), ("bad_chunks", bad),
                     ("n_chunks", chunks), ("passed", passed)):
            out[k].append(v)
    failed = (counts < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * counts)
    return out | {"n_words": counts, "n_repeat_words": repeats, "base_failed": failed, "kept": ~failed & np.array(out.pop("passed"), bool)}


@F.arrow_udf(StructType().add("size", LongType()).add("ratio", DoubleType()))
def _short_ratio(texts: pa.Array) -> pa.Array:
    packer = zstandard.ZstdCompressor(level=LEVEL)
    short = [short_form(t) for t in texts.to_pylist()]
    return pa.StructArray.from_arrays([pa.array(map(len, short), pa.int64()),
                                       pa.array([len(packer.compress(t)) / len(t) for t in short], pa.float64())], ["size", "ratio"])


def learn_curve(docs: DataFrame, labels: DataFrame) -> Curve | None:
    """The curve of the corpus, from up to 20,000 documents whose labels all say ``quality`` 1.

    They are chosen by a hash of their id. Only their sizes and ratios reach the driver. Blank
    texts and those that ``docs`` lacks don't count; with fewer than 50 left there is no curve.
    """
    good = (labels.groupBy("doc_id").agg(F.min(F.coalesce("quality", F.lit(0))).alias("quality")).where("quality = 1 AND doc_id IS NOT NULL")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED).select("doc_id"))
    texts = docs.select("doc_id", "text").where(F.trim("text") != "").join(F.broadcast(good), "doc_id", "left_semi")
    found = (texts.select("doc_id", _short_ratio("text").alias("m")).groupBy("doc_id").agg(F.min("m").alias("m"))
             .select("m.size", "m.ratio").toPandas())
    return fit_curve(found["size"].to_numpy(), found["ratio"].to_numpy())


def quality_report(docs: DataFrame, curve: Curve | None = None) -> DataFrame:
    """One row per document with its counts, compression figures and verdict.

    Reads ``doc_id`` and ``text`` only, so other columns can't clash. A null or blank text
    has no words and fails. Repeated rows are judged each for itself.
    """
    names = [x.split()[0] for x in REPORT.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            found = judge(words.texts(part, "text"), curve) | {"doc_id": part.column("doc_id")}
            yield pa.RecordBatch.from_arrays([pa.array(found[n]) if n != "doc_id" else found[n] for n in names], names)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, REPORT)


def keep_good(docs: DataFrame, curve: Curve | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns as they are.

    A null or blank text fails. Repeated rows stay repeated. Only texts go to Python and only
    verdicts come back.
    """
    @F.arrow_udf(BooleanType())
    def is_good(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array([bool(kept) for part in words.slices([batch], "text") for kept in judge(words.texts(part, "text"), curve)["kept"]], pa.bool_())

    return docs.where(is_good(docs["text"]))
