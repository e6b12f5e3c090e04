"""Shards against sums and checksums taken in plain Python, with copies that fit a shard and copies that don't."""

import zlib
from collections import defaultdict

from tenantmap.llm import shards


def test_copies_that_fit_a_shard_stay_together_and_larger_groups_are_spread(spark):
    # Made-up texts: one text fills about a third of all bytes, some have a few copies, the rest are single.
    texts = ["copied all over " * 20] * 250 + [f"text {i % 40} with copies " * (5 + i % 7) for i in range(160)]
    texts += [f"single text {i} ż " * (3 + i % 30) for i in range(900)] + [None, "", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shards.shard_documents(docs, 8).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    held, places, slots = defaultdict(int), defaultdict(set), defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        held[r["shard"]] += r["size"]
        places[data].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    share = sum(held.values()) / 8
    copies = defaultdict(int)
    for t in texts:
        copies[(t or "").encode()] += len((t or "").encode()) + 8
    assert all(len(places[t]) == 1 for t, size in copies.items() if size <= share)
    assert len(places[texts[0].encode()]) > 1
    assert all(abs(n - share) < share / 10 for n in held.values()) and len(held) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
