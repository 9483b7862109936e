"""A small made-up corpus with odd rows, and plain versions of the text rules."""

from __future__ import annotations

import random
import re
import string

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id bigint, text string, lang string, source string, piece string, slot bigint"


def made_up_texts() -> list[str | None]:
    """Random words with exact, near and partial copies, empty and null texts, and one long text."""
    rng = random.Random(4)
    syllables = ["ka", "Lo", "mi", "né", "ru", "sta", "to", "vor"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(90)
    texts: list[str | None] = [prose(rng.randint(1, 200)) for _ in range(40)]
    texts += [texts[0], texts[0].swapcase(), texts[1].upper(), None, None, "", " \n\t", "one", "One", "a b c", "!!!", "ab" * 600, "x" * 1000, prose(20_000)]
    texts += [f"{prose(rng.randint(0, 60))} {passage}\n{prose(5)}" for _ in range(12)]
    near = prose(300).split()
    for k in range(8):
        texts.append(" ".join(near[:k * 30] + [word()] + near[k * 30 + 1:]))
    return texts


def documents(spark):
    """The texts as documents, with columns whose names the operators might use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "xx", ("big", "big", "small", None)[i % 4], "other", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
