"""Cached word ids against the tokenizer's own encoding of whole texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadflow.llm.token_files import Encoder, word_tokenizer

ODD = ["", " ", "Don't we'll I'VE x'S 'twas rock'n'roll ''s !'re", "Straße ÉCOLE naïve ÅNGSTRÖM ÿ ªº µm ½ x² 10°C",
       "école cafés Å ñ ́alone", "İstanbul ŒUVRE œuvre ΣΑΣ ǅ ﬁn ẞ", "a\xa0b\x85c d​e\xadf",
       "a\x1cb\x1d c\x1f", "<|endoftext|> a<|endoftext|>b <|startoftext|>, <|end", "日本語 テスト ไทย हिन्दी", "👩‍💻🇫🇷!!??", "1234567 3.14 a1b2",
       "\x00 \x7f ﻿x �", "$$$ &&& word$$$ (word) [WORD]{Word}", "--- ... ¡hola! ¿qué? «oui»"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_ids_of_whole_texts(name):
    with open(word_tokenizer().replace("word_bpe_49k.json", name), encoding="utf-8") as file:
        definition = file.read()
    rng = random.Random(4)
    letters = [*"abcXYZéÜß'’.,!-<|>0½ \n\t\xa0́İœ"] + [chr(c) for c in range(0x20, 0x180)]
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)]
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    encoder = Encoder(definition)
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [w.ids for w in whole]
