"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

Each leaf of the tree holds the merge rank of one symbol and its right neighbour, so the
root names the leftmost pair of lowest rank. Merging it changes three leaves; each change
is carried to the root in logarithmic time, until no pair can be merged. The words of a
batch are merged side by side: one tree per row of an array, one merge per row and step.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tenantmap.llm import words

_NONE = np.int64(1 << 62)
_POSITION_BITS = 24
_AT = (1 << _POSITION_BITS) - 1
_LONG = 512
# Characters that are in composed form already: those below U+0300, and dashes, quotation marks and dots.
# The lower case of two letters lies elsewhere.
_LATIN = re.compile("[\\x00-\\u0239\\u023b-\\u023d\\u023f-\\u02ff\\u2010-\\u2027]*")
# str.split also cuts at these four control characters, which are no white space in Unicode.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WHITE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
_SPACE, _LETTER, _DIGIT, _SIGN = range(4)
# The endings after an apostrophe: those of one letter, then the first and second letters of the others.
_ENDINGS = [np.array(list(map(ord, letters)), np.uint16) for letters in ("stmd", "rvl", "eel")]


def _kinds() -> np.ndarray:
    """The kind of each character that ``_LATIN`` allows, as the vocabulary's own split rule tells them apart."""
    kinds = np.full(0x2028, _SIGN, np.uint8)
    for c in map(chr, range(0x300)):
        if _WHITE.match(c):
            kinds[ord(c)] = _SPACE
        elif c.isalpha():
            kinds[ord(c)] = _LETTER
        elif c.isnumeric():
            kinds[ord(c)] = _DIGIT
    return kinds


_KINDS = _kinds()


def latin_pieces(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in order, as UTF-8, and the number of each text's first one (and of the end).

    A piece is a run of letters, a digit, a run of signs, or one of the endings 's 't 're 've 'm 'll 'd
    whose apostrophe follows no other sign. Texts are in lower case and hold characters of ``_LATIN`` only.
    """
    chars = np.frombuffer("\n".join([*texts, ""]).encode("utf-16-le"), np.uint16)
    kinds = _KINDS[chars]
    begins = kinds == _DIGIT
    begins[:1] = True
    begins[1:] |= kinds[1:] != kinds[:-1]
    marks = np.flatnonzero((chars == ord("'")) & begins)  # a line end follows every text
    one = chars[marks + 1]
    two = chars[np.minimum(marks + 2, len(chars) - 1)]
    short = np.isin(one, _ENDINGS[0])
    long = ((one[:, None] == _ENDINGS[1]) & (two[:, None] == _ENDINGS[2])).any(axis=1)
    begins[marks[short | long] + 1] = False
    begins[marks[short] + 2] = True
    begins[marks[long] + 3] = True
    shown = kinds != _SPACE
    begins &= shown
    texts_at = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(np.flatnonzero(begins), texts_at)
    chars, begins = chars[shown], begins[shown]
    starts = np.append(np.flatnonzero(begins), len(chars))
    if len(chars) and chars.max() > 127:
        sizes = 1 + (chars > 0x7f).astype(np.int64) + (chars > 0x7ff)
        starts = np.append(0, np.cumsum(sizes))[starts]
        data = chars.tobytes().decode("utf-16-le").encode()
    else:
        data = chars.astype(np.uint8).tobytes()
    buffers = [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers), first


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Recent:
    """Values of keys that were asked for lately. Holds about twice ``most`` of them; frequent ones are never forgotten."""

    def __init__(self, most: int):
        self._most, self._older, self.values = most, {}, {}

    def missing(self, keys: set) -> list:
        """The keys without a value. ``values`` has those of all others."""
        if len(self.values) > self._most:
            self._older, self.values = self.values, {}
        keys = keys - self.values.keys()
        again = keys & self._older.keys()
        self.values.update((k, self._older[k]) for k in again)
        return list(keys - again)


class WordBpe:
    """Codec of one tokenizer file whose words end in a suffix. Encodes to unsigned 32-bit ids."""

    def __init__(self, definition: str, remember: int = 150_000):
        spec = json.loads(definition)
        model, vocab = spec["model"], spec["model"]["vocab"]
        library = Tokenizer.from_str(definition)
        self._normalize, self._pieces = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        chars, end = _byte_characters(), model["end_of_word_suffix"]
        self._byte_of = {c: b for b, c in enumerate(chars)}
        self._inner = np.array([vocab[c] for c in chars], np.int64)
        self._last = np.array([vocab[c + end] for c in chars], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self._pairs, self._ranks = np.append(pairs[order], _NONE), np.append(order, -1).astype(np.int64)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        # Ranks of all pairs of single bytes, the second one inside or at the end of a word: most lookups are these.
        left, right = np.repeat(self._inner, 512), np.tile(np.concatenate([self._inner, self._last]), 256)
        self._first = self._rank_keys(left, right, np.zeros(1, np.int64))
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        # What every special token starts with; an empty string, found in every text, if they share nothing.
        self._mark = os.path.commonprefix(list(self._special)) if self._special else "\0"
        names = {i: t for t, i in (vocab | self._special).items()}
        self._text = np.array([names.get(i, "") for i in range(max(names) + 1)], object)
        self._known, self._ids = Recent(remember), Recent(2 * remember)  # of words in other scripts and of all pieces

    def _rank_keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Leaf values: merge rank, then position; a value above all others if no merge applies."""
        pair = (left << 32) | right
        found = np.searchsorted(self._pairs, pair)
        return np.where((right >= 0) & (self._pairs[found] == pair), (self._ranks[found] << _POSITION_BITS) | at, _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece (bytes of one word part), as little-endian unsigned 32-bit integers."""
        out = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if len(piece) > _LONG:
                out[i] = self._merge_long(piece)
            elif piece:
                by_width.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            step = max(1, (1 << 19) // width)
            for k in range(0, len(members), step):
                some = members[k:k + step]
                for i, ids in zip(some, self._merge_rows([pieces[i] for i in some], width)):
                    out[i] = ids
        return out

    def _start(self, piece: np.ndarray) -> np.ndarray:
        ids = self._inner[piece]
        ids[-1] = self._last[piece[-1]]
        return ids

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        n = len(pieces)
        size = np.fromiter(map(len, pieces), np.int64, n)
        row, at = np.repeat(np.arange(n), size), np.arange(size.sum()) - np.repeat(words.starts(size), size)
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        ids = np.full((n, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        ids[row, at] = self._inner[flat]
        ids[np.arange(n), size - 1] = self._last[flat[np.cumsum(size) - 1]]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NONE, np.int64)
        if (pair := np.flatnonzero(row[1:] == row[:-1])).size:
            ends_word = at[pair + 1] == size[row[pair]] - 1
            rank = self._first[flat[pair].astype(np.int64) * 512 + flat[pair + 1] + 256 * ends_word]
            tree[row[pair], width + at[pair]] = np.where(rank < _NONE, rank | at[pair], _NONE)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        def put(rows: np.ndarray, leaf: np.ndarray, value: np.ndarray | np.int64) -> None:
            node = leaf + width
            tree[rows, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        live = np.arange(n)
        while len(live := live[tree[live, 1] < _NONE]):
            best = tree[live, 1]
            here = best & _AT
            gone = after[live, here]
            then = after[live, gone]
            ids[live, here] = self._merged[best >> _POSITION_BITS]
            ids[live, gone] = -1
            after[live, here] = then
            inside = then < width
            before[live[inside], then[inside]] = here[inside]
            put(live, gone, _NONE)
            put(live, here, self._rank_keys(ids[live, here], ids[live, np.minimum(then, width)], here))
            prior = before[live, here]
            some = prior >= 0
            if some.any():
                rows, left = live[some], prior[some]
                put(rows, left, self._rank_keys(ids[rows, left], ids[rows, here[some]], left))
        left = ids >= 0
        ends = np.cumsum(left.sum(axis=1)) * 4
        packed = ids[left].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge_long(self, piece: bytes) -> bytes:
        """The same tree for one long piece, in plain integers."""
        ids = self._start(np.frombuffer(piece, np.uint8))
        n, width = len(ids), 1 << (len(ids) - 1).bit_length()
        tree = np.full(2 * width, _NONE, np.int64)
        tree[width:width + n - 1] = self._rank_keys(ids[:-1], ids[1:], np.arange(n - 1))
        level = width
        while level > 1:
            tree[level // 2:level] = np.minimum(tree[level:2 * level:2], tree[level + 1:2 * level:2])
            level //= 2
        tree, ids, none = tree.tolist(), ids.tolist(), int(_NONE)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank_of = self._rank_of()

        def put(leaf: int, value: int) -> None:
            node = leaf + width
            tree[node] = value
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def key(at: int) -> int:
            rank = rank_of.get((ids[at] << 32) | ids[after[at]]) if after[at] < n else None
            return none if rank is None else (rank << _POSITION_BITS) | at

        while tree[1] < none:
            here, gone = tree[1] & _AT, after[tree[1] & _AT]
            ids[here] = int(self._merged[tree[1] >> _POSITION_BITS])
            ids[gone], after[here] = -1, after[gone]
            if after[here] < n:
                before[after[here]] = here
            put(gone, none)
            put(here, key(here))
            if before[here] >= 0:
                put(before[here], key(before[here]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    @lru_cache(maxsize=1)
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self._pairs[:-1].tolist(), self._ranks[:-1].tolist()))

    def _split(self, word: str) -> list[bytes | int]:
        """Pieces of a word between white space; special tokens inside it as their ids."""
        out: list[bytes | int] = []
        for part in self._cut.split(word) if self._cut and self._mark in word else (word,):
            if part in self._special:
                out.append(self._special[part])
            elif part:
                out += [bytes(map(self._byte_of.__getitem__, p)) for p, _ in self._pieces(self._normalize(part))]
        return out

    def _learn(self, unknown: list[bytes | int]) -> None:
        pieces = [p for p in unknown if isinstance(p, bytes)]
        self._ids.values.update(zip(pieces, self.merge(pieces)))
        self._ids.values.update((p, p.to_bytes(4, "little")) for p in unknown if isinstance(p, int))

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        """Ids of any texts. Each distinct word takes the tokenizer file's own steps."""
        split = [[w for w in _WHITE.split(t) if w] if any(c in t for c in _SEPARATORS) else t.split() for t in texts]
        if new := self._known.missing(set().union(*split)):
            pieces = list(map(self._split, new))
            if unknown := self._ids.missing(set().union(*pieces)):
                self._learn(unknown)
            self._known.values.update(zip(new, (b"".join(map(self._ids.values.__getitem__, p)) for p in pieces)))
        return [b"".join(map(self._known.values.__getitem__, ws)) for ws in split]

    def _lower(self, text: str) -> str | None:
        """The text in lower case if its pieces can be told by the kinds of its characters.

        None if it may hold a special token, has other characters, or letters that become two.
        """
        if self._mark in text or not (text.isascii() or _LATIN.fullmatch(text)):
            return None
        low = text.lower()
        return low if len(low) == len(text) else None

    def _encode_latin(self, texts: list[str]) -> list[bytes]:
        """Ids of texts from :meth:`_lower`. Arrow numbers their pieces, so that only distinct ones become Python objects."""
        pieces, first = latin_pieces(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if unknown := self._ids.missing(set(distinct)):
            self._learn(unknown)
        ids = pa.array([self._ids.values[p] for p in distinct], pa.large_binary()).take(coded.indices)
        _, ends, packed = ids.buffers()
        at = np.frombuffer(ends, np.int64)[first].tolist() if len(ids) else [0] * len(first)
        packed = memoryview(packed or b"")
        return [bytes(packed[a:b]) for a, b in zip(at, at[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers, without added tokens."""
        lower = list(map(self._lower, texts))
        latin = iter(self._encode_latin([t for t in lower if t is not None]))
        other = iter(self._encode_words([t for t, low in zip(texts, lower) if low is None]))
        return [next(other if low is None else latin) for low in lower]

    def decode(self, ids: bytes) -> str:
        """Text of ids: the vocabulary has no decoder, so tokens are joined by one space."""
        return " ".join(self._text[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=2)
def codec(definition: str) -> WordBpe:
    """One codec per Python process and tokenizer definition."""
    return WordBpe(definition)


def shared_definition(docs: DataFrame, tokenizer_file: str):
    """The tokenizer file as a broadcast variable (a fixed size, whatever the data), so that executors need no copy."""
    return docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` text of every document.

    Reads ``doc_id`` and ``text`` only. A null text is empty: no ids and an empty decoded text.
    """
    definition = shared_definition(docs, tokenizer_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(definition.value)
        for part in words.slices(batches, "text"):
            ids = bpe.encode([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                                             ["doc_id", "ids", "decoded"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of the ids and of the decoded text."""
    definition = shared_definition(docs, tokenizer_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(definition.value)
        for part in words.slices(batches, "text"):
            ids = bpe.encode([t or "" for t in part.column("text").to_pylist()])
            digest = [hashlib.sha256(i).hexdigest() for i in ids]
            back = [hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(digest), pa.array(back)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
