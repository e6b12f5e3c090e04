"""Alignment of two tokenizers over the same texts.

The first is a byte-level BPE vocabulary, the second a sentencepiece model, which puts a space
before every text; the first gets that space too. Both token lists then spell the same bytes.
Each list becomes a dictionary from the byte offset where a token ends to its index. The
offsets that both dictionaries hold, in order, cut both lists into groups that cover the same
bytes. No token is empty, so in each group the last tokens, and only those, end together:
they are linked.

Neither tokenizer joins a word with the one before it, so each distinct word is aligned once.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from tenantmap.llm import words
from tenantmap.llm.bpe import Recent
from tenantmap.llm.exchange import join_counted, stored

# The split rule of byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 1 << 20  # ids take far more memory than their texts
_PAIR = 32  # bits of the second id in the number of a pair


class Aligned(NamedTuple):
    """The ids of both tokenizers for a text, and where each group ends: in bytes, and in ids of either list."""

    first: list[int]
    second: list[int]
    ends: list[int]
    first_cuts: list[int]
    second_cuts: list[int]


NOTHING = Aligned([], [], [], [], [])


class Word(NamedTuple):
    """How many ids of either tokenizer a word has, its groups as decimal ids (``a1,a2|b1;a3|b2,b3;``) and its linked pairs."""

    n_first: int
    n_second: int
    groups: str
    links: list[int]


class TokenizerPair:
    """Both tokenizers with the bytes that each of their tokens stands for."""

    def __init__(self, definition: str, model: bytes, remember: int = 400_000):
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        # Tokens are numbered in the order of their merges. The library that takes such ranks is four times as fast.
        ranks = {bytes(byte_of[c] for c in token): i for token, i in json.loads(definition)["model"]["vocab"].items() if byte_of.keys() >= set(token)}
        self._first = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._second = second = SentencePieceProcessor(model_proto=model)
        self.first_bytes = {i: token for token, i in ranks.items()}
        pieces = [second.id_to_piece(i) for i in range(second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        # Both tokenizers start anew at a space between words, if no piece holds a space after something else.
        self._apart = not any("▁" in p.lstrip("▁") for p in pieces)
        self._known = Recent(remember // 2)
        # The decimal ids of either tokenizer inside a group, then at the end of their side of it.
        self._first_text, self._second_text = (np.array([[f"{i}{mark}" for i in range(n)] for mark in marks], object)
                                               for n, marks in ((max(self.first_bytes) + 1, ",|"), (len(pieces), ",;")))

    def align(self, text: str) -> Aligned | None:
        """Align a text that starts with a space; None if one of the tokenizers changes its bytes."""
        first, second, want = self._first.encode_ordinary(text), self._second.encode(text[1:]), text.encode()
        sides = [list(map(tokens.__getitem__, ids)) for tokens, ids in ((self.first_bytes, first), (self.second_bytes, second))]
        if any(b"".join(side) != want for side in sides):
            return None
        ends, others = (dict(zip(accumulate(map(len, side)), count(1))) for side in sides)
        common = sorted(ends.keys() & others.keys())
        return Aligned(first, second, common, [ends[e] for e in common], [others[e] for e in common])

    def _align_words(self, words: list[str]) -> list[Word] | None:
        """Align words that follow each other with a space before each; None if a tokenizer changes their bytes."""
        found = self.align(" " + " ".join(words))
        if not found:
            return None
        first, second, ends, cuts, others = (np.array(numbers, np.int64) for numbers in found)
        # Each group's ids of the first list are followed by those of the second.
        ids = np.empty(len(first) + len(second), object)
        for side, text, cut, before in ((first, self._first_text, cuts, np.append(0, others[:-1])), (second, self._second_text, others, cuts)):
            closes = np.zeros(len(side), np.int64)
            closes[cut - 1] = 1
            ids[np.arange(len(side)) + np.repeat(before, np.diff(cut, prepend=0))] = text[closes, side]
        ids, links = ids.tolist(), (first[cuts - 1] << _PAIR | second[others - 1]).tolist()
        last = np.searchsorted(ends, np.cumsum([len(w.encode()) + 1 for w in words]))  # the group that ends each word
        id_cuts, link_cuts = [0, *(cuts + others)[last].tolist()], [0, *(last + 1).tolist()]
        return list(map(Word, np.diff(cuts[last], prepend=0).tolist(), np.diff(others[last], prepend=0).tolist(),
                        ["".join(ids[a:b]) for a, b in pairwise(id_cuts)], [links[a:b] for a, b in pairwise(link_cuts)]))

    def words(self, texts: list[str | None]) -> Iterator[list[Word]]:
        """Each text as its aligned words in order; none where there is no text or a tokenizer changes its bytes.

        Words are cut at single spaces. A text with other white space beside a space is one word.
        """
        split = [t.split(" ") if t else [] for t in texts]
        new = self._known.missing(set(chain.from_iterable(split)))
        known = self._known.values
        alone = [w for w in new if not self._apart or not w or w[0].isspace() or w[-1].isspace()]
        known.update(dict.fromkeys(alone))
        plain = list(set(new).difference(alone))
        if plain:
            known.update(zip(plain, self._align_words(plain) or [None] * len(plain)))
        for text, words in zip(texts, split):
            found = list(map(known.__getitem__, words))
            yield found if None not in found else self._align_words([text]) or []


@lru_cache(maxsize=1)
def _tokenizers(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


def _shared_files(docs: DataFrame, byte_level_file: str, piece_file: str):
    """Both files as a broadcast variable (a fixed size, whatever the data), so that executors need no copy."""
    return docs.sparkSession.sparkContext.broadcast((Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Per row of ``docs``: its ``doc_id``, the ids ``first`` and ``second`` of both tokenizers, and where groups end.

    Group ``k`` holds the ids from ``first_cuts[k - 1]`` to ``first_cuts[k]`` of the one list and
    likewise of the other. Texts that are null or empty, and those whose bytes one of the
    tokenizers changes, have empty lists. Reads ``doc_id`` (any value, null and repeated
    ones too) and ``text`` only.
    """
    files = _shared_files(docs, byte_level_file, piece_file)
    names = ["doc_id", "first", "second", "first_cuts", "second_cuts"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(*files.value)
        for part in words.slices(batches, "text", SLICE_BYTES):
            found = [t and pair.align(" " + t) or NOTHING for t in part.column("text").to_pylist()]
            rows = [(a.first, a.second, a.first_cuts, a.second_cuts) for a in found]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.list_(pa.int32())) for c in zip(*rows))], names)

    return _texts(docs).mapInArrow(run, "doc_id long, first array<int>, second array<int>, first_cuts array<int>, second_cuts array<int>")


def alignment_report(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Per row of ``docs`` the size of its alignment, a digest of its groups and how common its links are.

    ``n_best`` counts the links that are the most frequent ones of their second id in all
    documents (ties included), ``count_sum`` adds up how often each link occurs in all
    documents. Rows without tokens have zeros and an empty digest. Reads as :func:`align_documents`.
    """
    files = _shared_files(docs, byte_level_file, piece_file)
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(*files.value)
        for part in words.slices(batches, "text", SLICE_BYTES):
            rows = []
            for found in pair.words(part.column("text").to_pylist()):
                n_first, n_second, groups, linked = zip(*found) if found else [()] * 4
                links = Counter(chain.from_iterable(linked))
                digest = hashlib.sha256("".join(groups)[:-1].encode()).hexdigest() if found else ""
                rows.append((sum(n_first), sum(n_second), links.total(), digest, list(links), list(links.values())))
            kinds = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*rows), kinds)], names)

    aligned = stored(_texts(docs).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", "l.pairs", "l.times")
    # How often each link occurs, and in how many rows.
    counts = stored(links.groupBy("pairs").agg(F.sum("times").alias("count"), F.count("*").alias("n")), "link-counts")
    second_id = F.col("pairs").bitwiseAND((1 << _PAIR) - 1)
    highest = counts.groupBy(second_id.alias("second")).agg(F.max("count").alias("highest"))
    judged = stored(counts.withColumn("second", second_id).join(highest, "second")
                    .select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"), "n"), "judged-links")
    sums = join_counted(links, judged, ["pairs"]).groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", number("n_links"), number("n_best"), number("count_sum"), "groups_sha256")
