"""Words that two tokenizers share are aligned once. All texts are made up."""

import os
from pathlib import Path

from tenantmap.llm import alignment


def test_frequent_words_are_aligned_once(monkeypatch):
    folder = Path(os.environ["TOKENIZER_DIR"])
    pair = alignment.TokenizerPair((folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes(), remember=8)
    aligned, align_words = [], pair._align_words
    monkeypatch.setattr(pair, "_align_words", lambda words: aligned.extend(words) or align_words(words))
    for i in range(20):
        assert len(next(pair.words([f"the a{i} b{i} c{i}"]))) == 4
    assert aligned.count("the") == 1
