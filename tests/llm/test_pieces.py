"""Each piece of a word is looked up once, with the ids of the tokenizers library. All texts are made up."""

import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tenantmap.llm import bpe
from tenantmap.llm.jobs import tokenizer_file


def test_pieces_are_not_learnt_again_between_other_signs(monkeypatch):
    codec, learnt = bpe.WordBpe(Path(tokenizer_file()).read_text(encoding="utf-8")), []
    codec.encode(["river ( stone ’ 's"])
    monkeypatch.setattr(codec, "_learn", learnt.extend)
    assert all(codec.encode(["(River(stone's", "’river’STONE"])) and not learnt


def test_pieces_of_mixed_signs_equal_the_library():
    codec, library = bpe.WordBpe(Path(tokenizer_file()).read_text(encoding="utf-8")), Tokenizer.from_file(tokenizer_file())
    parts = ["'s", "'RE", "'ll", "'", "’", "—", "…", " ", "\n", "\x1c", "\x85", "a", "re", "É", "Ⱥ", "½", "12", "_", "!!", "v", "日", "<|endoftext|>"]
    chosen = random.Random(5)
    texts = ["", " ", "'", "it'", *("".join(chosen.choices(parts[:n], k=12)) for n in (14, 20, 22) for _ in range(300))]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
