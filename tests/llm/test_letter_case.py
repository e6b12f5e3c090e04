"""Words that differ only in case are looked up as one, with the ids of the tokenizers library. All texts are made up."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tenantmap.llm import bpe
from tenantmap.llm.jobs import tokenizer_file


def test_capitals_of_latin_texts_are_not_learnt_again(monkeypatch):
    codec, learnt = bpe.WordBpe(Path(tokenizer_file()).read_text(encoding="utf-8")), []
    want = codec.encode(["été à côté, straße"])
    monkeypatch.setattr(codec, "_learn", learnt.extend)
    assert codec.encode(["ÉTÉ À Côté, Straße"]) == want and not learnt


def test_ids_equal_the_library_in_any_case():
    texts = ["İstanbul ÉTÉ", "Ǆ ǅ ẞ ß ŉ", "É<|endoftext|>É É", "Ωσ ΟΣ É", "É'S l'Été ª º ² ½É", "日本É É", "ÀB1_É--É", "ĳ Ĳ ʼn É\x1cÉ", "À É", "Kelvin K Å"]
    codec, library = bpe.WordBpe(Path(tokenizer_file()).read_text(encoding="utf-8")), Tokenizer.from_file(tokenizer_file())
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
