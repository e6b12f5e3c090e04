"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is its words (A-Z in lower case), each ended by a space, and a final end mark. Every
byte is predicted bit by bit. Each predictor counts how a bit fell before in one context:
the last one, two, three or five bytes of the word, or all of it so far, hashed into a
table of fixed size. Mixing weights, chosen by how often the whole prefix was seen, combine
the predictors in the logistic domain, and an adaptive map corrects the mixed probability.
Weights and map are learnt online, word batch by word batch, from counts that leave out the
occurrence at hand. Groups of training documents, such as languages, use words differently:
each word's probability is also scaled to every class of groups, and a text scores as the
mixture of all classes, so that its own group need not be known. All contexts lie within a word, so the corpus is first reduced to its
distinct words: counting, learning and scoring happen once per distinct word, and documents
add up what their words scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantmap.llm import words
from tenantmap.llm.exchange import stored

FOLDS, HELD_OUT = 5, 1
BLOCK_BYTES = 16 << 20
ORDERS = (1, 2, 3, 5)
SLOT_BITS = (16, 19, 19, 20, 21)  # of each order, then of the whole prefix
OFFSETS = np.cumsum([0] + [1 << b for b in SLOT_BITS])
SLOTS = int(OFFSETS[-1])
CHUNK = 1 << 19
END = b"\n"
GATES, STEPS = 12, 24
RATE = 0.1
WORDS_PER_BATCH = 20_000
# The mixing weights are updated after so many words.
FIT_BATCH = 1000
# Word use differs by group of documents (such as language); groups are hashed to so many classes.
CLASSES = 8
CLASS_STEP = 1 / 32
WORDS_PER_TABLE = 4_000_000


def spelled(distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words with their closing space, the word of each byte, and every context's hash per byte."""
    sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) + 1
    text = np.frombuffer(b" ".join([*distinct, b""]), np.uint8)
    word, first = np.repeat(np.arange(len(sizes)), sizes), np.repeat(words.starts(sizes), sizes)
    at = np.arange(len(text)) - first
    contexts, seen = [], np.zeros(len(text), np.uint64)
    for back in range(1, max(ORDERS) + 1):
        before = np.zeros(len(text), np.uint64)
        before[back:] = text[:-back].astype(np.uint64) + np.uint64(1)
        before[at < back] = 0
        seen = seen * np.uint64(257) + before
        if back in ORDERS:
            contexts.append(words.mix(seen + np.uint64(back << 56)))
    power = np.cumprod(np.full(int(sizes.max(initial=1)), 0x5851F42D4C957F2D, np.uint64), dtype=np.uint64)
    total = np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power[at], dtype=np.uint64)
    until = np.concatenate([np.zeros(1, np.uint64), total[:-1]])
    contexts.append(words.mix(until - until[first] + at.astype(np.uint64)))
    return text, word, np.stack(contexts)


def _slots(contexts: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Table slot of every predictor for the bits decided so far in each byte."""
    spread = node.astype(np.uint64) * np.uint64(0x9E3779B1)
    return np.stack([((c + spread) & np.uint64((1 << b) - 1)).astype(np.int64) + o for c, b, o in zip(contexts, SLOT_BITS, OFFSETS)])


def _bits(text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits: the bits before it as a tree node, and the bit."""
    for k in range(8):
        yield (1 << k) | (text.astype(np.int64) >> (8 - k)), (text >> (7 - k)) & 1


def count_bits(distinct: list[bytes], counts: np.ndarray, table: np.ndarray) -> None:
    """Add every bit of the words, as often as they occur, to ``table`` (bit, slot)."""
    text, word, contexts = spelled(distinct)
    weight = np.tile(counts[word].astype(float), len(SLOT_BITS))
    for node, bit in _bits(text):
        at = _slots(contexts, node) + bit.astype(np.int64) * SLOTS
        table += np.bincount(at.ravel(), weight, 2 * SLOTS).reshape(2, SLOTS)


class Mixer:
    """Gated weights over the predictors and an adaptive map of the result."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.weights = np.full((GATES, len(SLOT_BITS)), 1.0 / len(SLOT_BITS))
        self.map = np.ones((2, GATES, STEPS)) * 0.5
        self._ready: tuple[np.ndarray, np.ndarray] | None = None

    def _inputs_without(self, slots: np.ndarray, bit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logits and gate of every bit from counts that leave its own occurrence out."""
        zero = np.maximum(self.table[0][slots].astype(np.float32) - (bit == 0), 0)
        one = np.maximum(self.table[1][slots].astype(np.float32) - (bit == 1), 0)
        return self._logits(zero, one), self._gates(zero[-1], one[-1])

    @staticmethod
    def _logits(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
        return np.log((one + np.float32(0.05)) / (zero + np.float32(0.05)))

    @staticmethod
    def _gates(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
        return np.minimum(np.log2(1 + zero + one), GATES - 1).astype(np.int8)

    def _mapped(self, mixed: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of a one after the map, and the map's step."""
        step = np.clip((mixed + 12).astype(np.int64), 0, STEPS - 1)
        plain = 1 / (1 + np.exp(-mixed))
        # Each step corrects the mean error seen there; few observations hardly count.
        seen = self.map[:, gate, step]
        return np.clip(0.5 * plain + 0.5 * (seen[1] + 20 * plain) / (seen[0] + seen[1] + 20), 1e-6, 1 - 1e-6), step

    def learn(self, distinct: list[bytes], counts: np.ndarray) -> None:
        text, word, contexts = spelled(distinct)
        weight = counts[word].astype(float)
        for node, bit in _bits(text):
            inputs, gate = self._inputs_without(_slots(contexts, node), bit)
            mixed = np.clip((self.weights[gate].T * inputs).sum(axis=0), -12, 12)
            _, step = self._mapped(mixed, gate)
            for value in (0, 1):
                some = bit == value
                np.add.at(self.map[value], (gate[some], step[some]), weight[some])
            error = (bit - 1 / (1 + np.exp(-mixed))) * weight
            total = np.bincount(gate, weight, GATES) + 1
            for k, x in enumerate(inputs):
                self.weights[:, k] += RATE * np.bincount(gate, error * x, GATES) / total

    def score(self, distinct: list[bytes]) -> np.ndarray:
        """Natural log probability of each word with its closing space."""
        if self._ready is None:
            zero, one = self.table.astype(np.float32)
            self._ready = self._logits(zero, one), self._gates(zero, one)
        logits, gates = self._ready
        text, word, contexts = spelled(distinct)
        weights, out = self.weights.astype(np.float32).T.copy(), np.zeros(len(text))
        for node, bit in _bits(text):
            slots = _slots(contexts, node)
            gate = gates[slots[-1]]
            mixed = sum(w[gate] * logits[at] for w, at in zip(weights, slots))
            one, _ = self._mapped(np.clip(mixed, -12, 12), gate)
            out += np.log(np.where(bit == 1, one, 1 - one))
        return np.bincount(word, out, len(distinct))


def is_held_out(doc_id: int | None) -> bool:
    return zlib.crc32(str(doc_id).encode()) % FOLDS == HELD_OUT


_CLASS_COLUMNS = [f"n{k}" for k in range(CLASSES)]


def _numbered(docs: DataFrame, group_column: str) -> DataFrame:
    """Blocks of texts as word numbers: one row per document, and one per distinct word of the block with its training count."""
    names = ["block", "doc_id", "held_out", "n_bytes", "codes", "code", "word", "n", *_CLASS_COLUMNS]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.int32(), pa.binary(), *[pa.int64()] * (1 + CLASSES)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for number, part in enumerate(words.slices(batches, "text", BLOCK_BYTES)):
            block = (TaskContext.get().partitionId() << 32) + number
            texts, ids = words.texts(part, "text"), part.column("doc_id").to_pylist()
            codes, counts, distinct = words.number_words([t.lower() for t in texts])
            held = np.array(list(map(is_held_out, ids)), bool)
            group = np.array([zlib.crc32((g or "").encode()) % CLASSES for g in part.column("group").to_pylist()], np.int64)
            learnt = np.repeat(~held, counts)
            # The end mark is a word of its own, which no text can hold.
            distinct = [*distinct, END]
            seen = np.bincount(codes[learnt] * CLASSES + np.repeat(group, counts)[learnt], minlength=len(distinct) * CLASSES).reshape(-1, CLASSES)
            seen[-1] = np.bincount(group[~held], minlength=CLASSES)
            at = words.starts(counts).tolist()
            packed = [packer.compress(codes[a:a + n].astype("<i4").tobytes()) for a, n in zip(at, counts.tolist())]
            columns = [[block] * len(ids), ids, held, list(map(len, texts)), packed]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, types), *(pa.nulls(len(ids), t) for t in types[5:])], names)
            n = len(distinct)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), *(pa.nulls(n, t) for t in types[1:5]),
                                              pa.array(np.arange(n, dtype=np.int32)), pa.array(distinct, pa.binary()), pa.array(seen.sum(axis=1)), *map(pa.array, seen.T.copy())], names)

    label = docs[group_column].cast("string") if group_column in docs.columns else F.lit("")
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text", label.alias("group")).mapInArrow(
        run, "block long, doc_id long, held_out boolean, n_bytes long, codes binary, code int, word binary, n long, "
        + ", ".join(f"{c} long" for c in _CLASS_COLUMNS))


def _word_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, WORDS_PER_BATCH):
            part = batch.slice(at, WORDS_PER_BATCH)
            yield part, part.column("word").to_pylist(), part.column("n").to_numpy()


def count_table(vocabulary: DataFrame, tasks: int) -> np.ndarray:
    """Bit counts in every slot over all training words: tasks count, chunks of the table are summed apart."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, empty = np.zeros((2, SLOTS), np.float32), True
        for _, distinct, counts in _word_batches(batches):
            count_bits(distinct, counts, table)
            empty = False
        for at in range(0, 0 if empty else SLOTS, CHUNK):
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([zstandard.compress(table[:, at:at + CHUNK].tobytes(), 1)])], ["at", "counts"])

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zstandard.decompress(c.as_py()), np.float32) for c in rows.column("counts"))
        return pa.table([pa.array([key[0].as_py()], pa.int64()), pa.array([total.tobytes()])], ["at", "counts"])

    parts = vocabulary.where("n > 0").select("word", "n").repartition(tasks).mapInArrow(run, "at long, counts binary")
    table = np.zeros((2, SLOTS), np.float32)
    for row in parts.groupBy("at").applyInArrow(add, "at long, counts binary").toLocalIterator():  # a table of fixed size
        part = np.frombuffer(row["counts"], np.float32).reshape(2, -1)
        table[:, row["at"]:row["at"] + part.shape[1]] = part
    return table


def _learn_mixer(vocabulary: DataFrame, table, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and map learnt online from all words of every task, then averaged and added up."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, learnt = Mixer(table.value), False
        for _, distinct, counts in _word_batches(batches):
            for at in range(0, len(distinct), FIT_BATCH):
                mixer.learn(distinct[at:at + FIT_BATCH], counts[at:at + FIT_BATCH])
                learnt = True
        if learnt:
            yield pa.RecordBatch.from_arrays([pa.array([mixer.weights.tobytes()]), pa.array([mixer.map.tobytes()])], ["weights", "map"])

    found = vocabulary.where("n > 0").select("word", "n").repartition(tasks, F.xxhash64("word")).sortWithinPartitions(F.xxhash64("word")).mapInArrow(run, "weights binary, map binary").collect()  # one small row a task
    start = Mixer(np.zeros((2, 1)))
    if not found:
        return start.weights, start.map
    return (np.mean([np.frombuffer(r["weights"]) for r in found], axis=0).reshape(start.weights.shape),
            np.sum([np.frombuffer(r["map"]) for r in found], axis=0).reshape(start.map.shape))


def score_documents(docs: DataFrame, group_column: str = "lang") -> DataFrame:
    """Scores of every document under a word-frequency baseline and under the mixing model, as log10 probabilities.

    The documents outside the held-out fifth (by a checksum of the id) are learnt from. Runs
    of white space count as one space. A null or blank text is its end mark alone. Reads
    ``doc_id`` and ``text``, and ``group_column`` of training documents if there is one; an
    empty table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    numbered = stored(_numbered(docs, group_column), "numbered-texts")
    entries = numbered.where("word is not null").select("block", "code", "word", "n", *_CLASS_COLUMNS)
    vocabulary = stored(entries.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", *_CLASS_COLUMNS))), "vocabulary")
    total = vocabulary.agg(F.count_if(F.col("n") > 0).alias("distinct"), *(F.sum(c).alias(c) for c in ("n", *_CLASS_COLUMNS))).first()
    tokens, distinct = total["n"] or 0, total["distinct"]
    share = (np.array([total[c] or 0 for c in _CLASS_COLUMNS], float) + 1e-3) / (tokens + 1e-3 * CLASSES)
    tasks = max(6, -(-distinct // WORDS_PER_TABLE))
    table = context.broadcast(count_table(vocabulary, tasks))
    weights, seen = _learn_mixer(vocabulary, table, tasks)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(table.value)
        mixer.weights, mixer.map = weights, seen
        for part, spelled_, n in _word_batches(batches):
            by_class = np.stack([part.column(c).to_numpy() for c in _CLASS_COLUMNS], axis=1)
            ratio = np.log10((by_class / share + 1) / (n[:, None] + 1))  # how much likelier a class makes the word
            step = np.clip(np.rint(ratio / CLASS_STEP), -127, 127).astype(np.int8)
            yield pa.RecordBatch.from_arrays([part.column("word"), part.column("n"), pa.array((mixer.score(spelled_) / np.log(10)).astype(np.float32)),
                                              pa.array([r.tobytes() for r in step])], ["word", "n", "score", "classes"])

    def mass(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES)
        for batch in batches:
            step = np.frombuffer(b"".join(batch.column("classes").to_pylist()), np.int8).reshape(-1, CLASSES)
            total += (10 ** batch.column("score").to_numpy().astype(float)[:, None] * (10 ** (step * CLASS_STEP) - 1)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["mass"])

    scored = stored(vocabulary.mapInArrow(score, "word binary, n long, score float, classes binary"), "scored-words")
    # Scaling words up and down must leave a probability of one in all: words never seen keep theirs.
    extra = sum((np.frombuffer(r["mass"]) for r in scored.select("score", "classes").mapInArrow(mass, "mass binary").collect()), np.zeros(CLASSES))
    level = np.log10(np.maximum(1 + extra, 1e-3))

    def add(key: tuple, texts: pa.Table, known: pa.Table) -> pa.Table:
        n, model = np.zeros(known.num_rows), np.zeros((known.num_rows, CLASSES))
        code = known.column("code").to_numpy()
        step = np.frombuffer(b"".join(known.column("classes").to_pylist()), np.int8).reshape(-1, CLASSES)
        n[code], model[code] = known.column("n").to_numpy(), known.column("score").to_numpy()[:, None] + step * CLASS_STEP - level
        base = np.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))
        rows, end = [], len(n) - 1
        for packed in texts.column("codes").to_pylist():
            codes = np.append(np.frombuffer(zstandard.decompress(packed), "<i4"), end)
            by_class = model[codes].sum(axis=0) - np.log10(CLASSES)
            best = by_class.max()
            rows.append((len(codes), int((n[codes] > 0).sum()), tokens, base[codes].sum(), best + np.log10((10 ** (by_class - best)).sum())))
        columns = list(zip(*rows)) or [[]] * 5
        bits = -np.array(columns[4]) * np.log2(10) / np.maximum(1, texts.column("n_bytes").to_numpy())
        return pa.table([texts.column("doc_id"), texts.column("held_out"), *map(pa.array, columns, [pa.int64()] * 3 + [pa.float64()] * 2), pa.array(bits)],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    known = entries.select("block", "code", "word").join(scored, "word").select("block", "code", "n", "score", "classes")
    texts = numbered.where("codes is not null").select(F.col("block").alias("of"), "doc_id", "held_out", "n_bytes", "codes")
    return texts.groupBy("of").cogroup(known.groupBy("block")).applyInArrow(
        add, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
