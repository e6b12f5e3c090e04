"""Hard negatives, tokenizer alignment, repeated word passages and the whole pipeline against brute force.

All texts and vectors here are made up for the tests.
"""

import gc
import hashlib
import math
import os
import random
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tenantmap.llm import alignment, negatives, passages, repeats, words

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
DOCS = "doc_id long, text string, n_words string, spans string, row string"  # the last three clash with names inside


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghéü") for _ in range(rnd.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    passage = prose(2, 25)
    odd = ["  two  spaces ", "a\nb\t c  d", " \n", "<|endoftext|> <s>x</s>", "日本語 🎉 ½²", "it's I'LL 12", "x" * 3000, "　 x", "a \x1c b"]
    shared = [f"{prose(10 + i, 15)} {passage} {prose(40 + i % 3, 12)}" for i in range(8)]
    return [prose(1, 200), prose(1, 200), " ".join([prose(3, 21)] * 3), *shared, *odd, "", None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(texts)], DOCS)


def test_alignment_equals_brute_force(docs, texts):
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    pair = alignment.TokenizerPair(Path(FILES[0]).read_text(encoding="utf-8"), Path(FILES[1]).read_bytes())
    want, links = {}, {}
    for i, text in enumerate(texts):
        want[i], links[i] = (0, 0, 0, ""), []
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
        ends = [np.cumsum([len(tokens[x]) for x in ids]).tolist() for tokens, ids in ((pair.first_bytes, a.ids), (pair.second_bytes, b))]
        groups, at = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            here = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a.ids, b), at, here)))
            links[i].append((a.ids[here[0] - 1], b[here[1] - 1]))
            at = here
        want[i] = (len(a.ids), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts, best = Counter(x for found in links.values() for x in found), defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for r in alignment.alignment_report(docs, *FILES).collect():
        found = links[r["doc_id"]]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups_sha256"]) == want[r["doc_id"]], texts[r["doc_id"]]
        assert (r["n_links"], r["n_best"], r["count_sum"]) == (len(found), sum(counts[x] == best[x[1]] for x in found), sum(counts[x] for x in found))
    for r in alignment.align_documents(docs, *FILES).collect():
        assert (len(r["first"]), len(r["second"]), len(r["first_cuts"])) == want[r["doc_id"]][:3]


def test_words_that_start_earlier_go(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        found = (text or "").encode().split()
        gone = set()
        for k in range(len(found) - 19):
            run = tuple(found[k:k + 20])
            gone |= set(range(k, k + 20)) if run in seen else set()
            seen.add(run)
        want[i] = (len(found), len(gone), b" ".join(w for k, w in enumerate(found) if k not in gone).decode())
    assert sum(n for _, n, _ in want.values()) > 400
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in passages.cut_repeats(docs).collect()} == want
    # Grams with more seeds than a task may hold give the same repeats.
    cover = lambda rows: {r["doc_id"]: {k for s in r["spans"] for k in range(s["low"], s["high"])} for r in rows.collect()}
    whole, divided = (cover(passages.earlier_repeats(docs, most)) for most in (20_000, 1))
    assert {d: {k for k in c if k < want[d][0]} for d, c in whole.items()} == {d: {k for k in c if k < want[d][0]} for d, c in divided.items()}


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rnd = np.random.default_rng(3)
    centres = rnd.standard_normal((3, 12))
    rows = [(i, (centres[i % 3] + rnd.standard_normal(12)).tolist(), i % 3 if i % 5 else (i + 1) % 3) for i in range(300)]
    rows += [(300 + i, rows[1][1], 2) for i in range(40)]  # equal scores
    odd = [(400, None, 1), (410, [1.0] * 12, None), (420, [math.nan] * 12, 1), (430, [math.inf] * 12, 1), (440, [None] * 12, 1),
           (None, [1.0] * 12, 1), (450, [1.0, 2.0], 1), (460, [], 1), rows[10]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, id string")
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 7)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 50)
    got = sorted(tuple(r) for r in negatives.mine_hard_negatives(table, lambda i: i % 10 == 0).collect())
    whole = [(i, [math.floor(256 * x) for x in v] + [0] * (12 - len(v)), y) for i, v, y in rows + [odd[6], odd[7]]]
    want = []
    for anchor, vector, label in whole:
        if anchor % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, y) for i, v, y in whole if i != anchor)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                found = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:10]
                want += [(anchor, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(found)]
    assert len(want) > 500 and got == sorted(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in (alignment.alignment_report(none, *FILES), passages.removal_report(none), negatives.mine_hard_negatives(vectors, lambda i: i % 2 == 0)):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents_and_columns(spark, out_dir):
    clean = [prose(100 + i, 300) for i in range(12)]
    texts = [*clean, clean[0], clean[1] + " more", "no", "buy now " * 200, "", None]
    rows = [(i, t, None if i % 2 else "en", 7) for i, t in enumerate(texts)] + [(3, clean[3], None, 7)]  # the last row repeats one
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int")
    docs.write.parquet(os.path.join(out_dir, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, out_dir)
        assert docs.columns == ["doc_id", "text", "lang", "kept"]
        assert {r["doc_id"] for r in docs.collect()} >= set(range(12))
    assert {r["doc_id"] for r in docs.collect()} == set(range(12))
    packed = corpus_pipeline.run(spark, out_dir).collect()
    assert {r["doc_id"] for r in packed} == set(range(12))


def test_slices_copy_no_texts():
    batch = pa.RecordBatch.from_arrays([pa.array([None, *["é" * 500_000] * 40])], ["text"])
    held = pa.total_allocated_bytes()
    tracemalloc.start()
    parts = words.slices([batch], "text", most=10_000_000)
    first = next(parts)
    peak, more = tracemalloc.get_traced_memory()[1], pa.total_allocated_bytes() - held
    tracemalloc.stop()
    assert peak + more < 1_000_000
    assert [p.num_rows for p in (first, *parts)] == [10, 10, 10, 10, 1]


def test_numbered_words_are_freed_at_once():
    text = " ".join(map(str, range(100_000))).encode()
    gc.disable()
    tracemalloc.start()
    for _ in range(3):
        words.number_words([text])
    left = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    gc.enable()
    assert left < 1_000_000


def test_cut_texts_keep_their_rows(spark):
    passage = "".join(f"word{i} " for i in range(60))
    rows = [(1, "é" + passage + "one", "a"), (2, passage + "two", None), (3, "unlike the others", "c"), (None, None, "d")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string, spans string")).where("text is null or text <> ''")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "éone", "a"), (2, "two", None), (3, "unlike the others", "c"), (None, None, "d")], key=str)
