"""Small made-up documents for the operator tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, row bigint, n bigint"
SOUNDS = {"aa": "ka lo mi tu re sa".split(), "bb": "ßer ung äch heit vor zu".split()}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 4))) for _ in range(words))


def documents(count: int = 60, seed: int = 5) -> list[tuple]:
    """Plain texts, near and exact copies, a long text, NULLs, blanks and a repeated row.

    The columns ``row`` and ``n`` clash with names that the operators use inside.
    """
    rng = random.Random(seed)
    texts = []
    for i in range(count):
        lang = ("aa", "bb")[i % 2]
        texts.append((sentence(rng, lang, 40 + i % 7).capitalize() + ".\n" + sentence(rng, lang, 30), lang))
    for i in range(0, 20, 4):
        texts.append(texts[i])
        texts.append((texts[i][0] + " Extra", texts[i][1]))
    texts.append((sentence(rng, "aa", 5000), "aa"))
    rows = [(i, t, lang, (None, "x", "y", "z")[i % 4], i, 1) for i, (t, lang) in enumerate(texts)]
    last = len(rows)
    rows += [(last, None, "aa", "x", 0, 0), (last + 1, "", None, "y", 0, 0), (last + 2, " \n\t ", None, None, 0, 0),
             (last + 3, "ka lo", "aa", "z", 0, 0), (last + 4, "123 !!", None, "x", 0, 0)]
    return rows + [rows[3]]
