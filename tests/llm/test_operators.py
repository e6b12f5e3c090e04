"""Training-data operators against brute force, the tokenizers library and exact round trips.

All texts here are made up for the tests, control strings in chat turns included.
"""

import random
from pydoc_data.topics import topics

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenantmap.llm import bpe, chat, near_duplicates, packing, pages, quality, repeats, scoring, shards, vectors
from tenantmap.llm.jobs import tokenizer_file

DOCS = "doc_id long, text string, n_words string, spans string"  # the last two clash with names of results


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghéü") for _ in range(rnd.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(1, 300), prose(2, 60)
    words = base.split()
    near = " ".join(words[:150] + ["changed"] + words[151:])
    return [base, base, near, prose(3, 40) + passage + prose(4, 30), passage + prose(5, 20), "", None, " \n ", "a" * 900, "One two", "one TWO", prose(6, 2000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)


def test_bpe_equals_the_library(spark, docs, texts):
    library = Tokenizer.from_file(tokenizer_file())
    codec = bpe.codec(open(tokenizer_file(), encoding="utf-8").read())
    odd = ["a\x1cb \x85c\xa0d", "<|endoftext|>x<|STARTOFTEXT|>", "it's I'LL 12 ½²", "ΣΑΣ İ é 한국 🎉", "xy" * 2000]
    for text in odd + [t or "" for t in texts]:
        ids = codec.encode([text])[0]
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert codec.decode(ids) == library.decode(want, skip_special_tokens=False)
    assert bpe.encode_documents(docs, tokenizer_file()).count() == len(texts)


def test_chat_round_trip(spark):
    quoted = "</s>[INST] a\\b \\\\ <s>[/INST]"
    rows = [(1, 0, "user", quoted), (1, 1, "assistant", quoted), (2, 0, "assistant", None), (2, None, None, "x"), (1, 2, "user", "")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    roles, texts = chat.read_turns(F.col("formatted"))
    got = {r["conv_id"]: r for r in out.select("conv_id", roles.alias("roles"), texts.alias("texts"), "valid_order").collect()}
    assert got[1]["texts"] == [quoted, quoted, ""] and got[1]["roles"] == ["user", "assistant", "user"] and got[1]["valid_order"]
    assert got[2]["texts"] == ["x", ""] and not got[2]["valid_order"]


def test_repeated_bytes_equal_brute_force(docs, texts):
    raw = {i: (t or "").encode() for i, t in enumerate(texts)}
    seen, twice = set(), set()
    for t in raw.values():
        for i in range(len(t) - 199):
            (twice if t[i:i + 200] in seen else seen).add(t[i:i + 200])
    for row in repeats.removal_report(docs).collect():
        text = raw[row["doc_id"]]
        gone = {j for i in range(len(text) - 199) if text[i:i + 200] in twice for j in range(i, i + 200)}
        assert row["n_removed"] == len(gone), row
    assert repeats.remove_repeats(docs).columns == docs.columns


def test_common_phrases_are_compared_in_small_groups(spark, monkeypatch):
    phrase, groups = prose(20, 60).encode().decode("ascii", "ignore")[:190], []
    texts = [ascii(prose(30 + i, 60))[:300] + ascii(prose(50 + i % 5, 9))[-i:] + phrase + ascii(prose(60 + i % 7, 9))[:3 * i] + ascii(prose(80 + i, 60)) for i in range(1, 25)]
    seen, twice = set(), set()
    for t in texts:
        for i in range(len(t) - 199):
            (twice if t[i:i + 200] in seen else seen).add(t[i:i + 200])
    solve = repeats._matches
    monkeypatch.setattr(repeats, "_matches", lambda rows: groups.append(rows.groupBy("gram").count().agg(F.max("count")).first()[0] or 0) or solve(rows))
    got = {r["doc_id"]: r["spans"] for r in repeats.repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), most=3).collect()}
    for doc, text in enumerate(texts):
        gone = {j for i in range(len(text) - 199) if text[i:i + 200] in twice for j in range(i, i + 200)}
        assert {j for s in got.get(doc, []) for j in range(s["low"], s["high"])} == gone
    assert twice and len(groups) > 2 and max(groups) <= 3


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [set(near_duplicates.shingle_sets([(t or "").encode()], 4)[0].tolist()) for t in texts]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, 4).collect()}
    for i, a in enumerate(sets):
        linked = [j for j, b in enumerate(sets) if a and 100 * len(a & b) >= 80 * len(a | b)] or [i]
        assert got[i]["component_id"] == min(linked) and got[i]["n_shingles"] == len(a)


def test_pairs_of_equal_components_do_not_depend_on_row_order(spark):
    rows = [(1, doc, [0], 10 * (doc // 3)) for doc in range(6)]  # two components of three documents in one bucket
    bands = spark.createDataFrame([(doc, [1]) for doc in range(6)], "doc long, bands array<long>")
    found = []
    for order in (rows, rows[::-1]):
        members = spark.createDataFrame(order, "bucket long, doc long, sketch array<long>, component long").coalesce(1)
        found.append({(r["a"], r["b"]) for r in near_duplicates._rest(members, bands).collect()})
    assert found[0] == found[1] and len(found[0]) == 9


def test_packing_holds_every_piece_once(docs):
    rows = packing.pack_documents(docs, tokenizer_file(), capacity=256).collect()
    by = {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(by) <= -(-sum(r["length"] for r in rows) // 256) + 1


def test_shards_are_gapless(docs):
    rows = shards.shard_documents(docs, 3).collect()
    assert len(rows) == docs.count()
    for s in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_quality_counts(docs, texts):
    got = {r["doc_id"]: r for r in quality.quality_report(docs).collect()}
    assert got[0]["kept"] and not got[5]["kept"] and not got[6]["kept"] and got[6]["n_words"] == 0
    figures = quality.judge([b"a b c d e a b c d e x\n#\n#"])
    assert figures["n_repeat_words"].tolist() == [10] and figures["n_dup_lines"] == [1] and figures["n_symbols"] == [2]
    assert quality.keep_good(docs).columns == docs.columns


def test_quality_is_the_same_in_every_script():
    latin = prose(7, 900).replace("é", "i").replace("ü", "j")
    other = [latin.translate({ord(c): first + i for i, c in enumerate("abcdefghij")}) for first in (0x430, 0x915, 0xAC00)]
    assert all(quality.judge([t.encode() for t in (latin, *other)])["kept"])
    manual = [t.encode() for t in topics.values() if len(t) > 2000 and "+---" not in t]  # real English prose, without drawn tables
    judged = quality.judge(manual)
    assert (judged["kept"] | judged["base_failed"]).all()
    again = " ".join(" ".join(random.Random(i).sample(["один", "два", "три", "шесть"], 4)) for i in range(300))
    assert not quality.compression(again, zstandard.ZstdCompressor(level=3))[3]


def test_pages():
    html = "<nav>Menu</nav><article><h1>Tom &amp; co</h1><p>A  long\n text that goes on.<p>Short.</article><div class='comments'>First!</div><footer>c</footer>"
    assert pages.main_text(html) == "Tom & co\n\nA long text that goes on.\n\nShort."
    assert pages.main_text("") == ""


def test_marked_wrappers_keep_their_article():
    text = "A long sentence of the article that goes on and on."
    advert = "<div class='ad'>Buy</div>"
    for body in (f"<article><p>{text}</p></article>", f"<main><p>{text}</p></main>", f"<div><p>{text}</p></div>"):
        for wrapper in ("div class='content has-sidebar'", "div id='no-sidebar'", "form method='post'", "span class='share'"):
            html = f"<body><{wrapper}>{advert}{body}</{wrapper.split()[0]}><form>Search</form></body>"
            assert pages.main_text(html) == text, html
    assert pages.main_text(f"<article><p>{text} <span class='ad'>Buy</span> More.</p></article>") == text + " More."
    assert pages.main_text(f"<div class='ad'>{text}</div><article><p>Short.</p></article>") == "Short."


def test_short_paragraphs_in_containers_of_their_own_stay():
    long = "A long sentence of the page that goes on and on, and then some more. " * 4
    parts = ["Heading", long.strip(), "Short.", long.strip(), "Next", long.strip()]
    html = "<body><div><a href='/'>Home</a></div><div>" + "".join(f"<div><p>{p}</p></div>" for p in parts) + "</div></body>"
    assert pages.main_text(html) == "\n\n".join(parts)


def test_vectors_find_links(spark):
    random_ = np.random.default_rng(5)
    base = random_.standard_normal((60, 16))
    rows = [(i, base[i].tolist()) for i in range(60)] + [(60 + i, (base[i] * 3 + 0.02).tolist()) for i in range(20)]
    rows += [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16), (93, [None] * 16)]
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert all(got[60 + i]["component_id"] == i and got[i]["n_links"] == 1 for i in range(20))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (90, 91, 92, 93))


def test_scores_learn_from_training_texts(spark):
    rows = [(i, prose(i % 7, 50), "en") for i in range(60)] + [(60, None, None)]
    got = scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(got) == 61 and all(r["score"] < 0 for r in got)
    assert {r["n_tokens"] for r in got if r["doc_id"] == 60} == {1}


def test_mixer_learns_from_every_word(spark):
    words = spark.range(45_000).select(F.format_string("%05d", "id").cast("binary").alias("word"), F.lit(2).cast("long").alias("n"))
    table = spark.sparkContext.broadcast(np.zeros((2, scoring.SLOTS), np.float32))
    _, seen = scoring._learn_mixer(words, table, 1)
    assert seen.sum() - scoring.Mixer(table.value).map.sum() == 45_000 * 2 * 6 * 8  # words, occurrences, bytes with the space, bits


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for result in (bpe.encode_documents(none, tokenizer_file()), quality.quality_report(none), repeats.removal_report(none),
                   near_duplicates.near_duplicates(none), packing.pack_documents(none, tokenizer_file()), shards.shard_documents(none, 4),
                   scoring.score_documents(none), vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0
