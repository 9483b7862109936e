"""Licence notices in texts: named phrases, and blocks that contain most words of a licence template.

The second part is an exact set-similarity join.  A template's words are ordered by how rare they are in
the corpus.  A block that holds the required share of them must hold one of the rarest few (the prefix),
so only blocks around such a word are compared, and only while enough words can still be met.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.session import ensure_utc

# Phrases that name a licence, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Short notices that name a licence.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files, to deal in the Software without restriction",
    "apache-2": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "gpl": "licensed under the GNU General Public License, version",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
# Creative Commons licences by label, and the versions that their notices name.
CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = ("International", "4.0 International", "3.0 Unported")
CONTAINMENT = 0.8
PARAGRAPH_WORDS = 15           # distinct words; a shorter paragraph, such as a heading, is joined to the next
_WORD_BYTES = bytes(c + 32 if chr(c) in string.ascii_uppercase else c if c > 127 or chr(c) in string.ascii_lowercase + string.digits
                    else 32 for c in range(256))

FOUND = ("n_words bigint, phrases array<struct<label:string,first_word:bigint>>, "
         "blocks array<struct<label:string,first_word:bigint,n_words:bigint,containment:double>>")


def byte_words(text: str | None) -> list[bytes]:
    """Words of letters and digits, A-Z lower-cased; characters outside ASCII are letters."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def phrase_places(found: list[bytes], phrases: Mapping[bytes, str]) -> list[tuple[str, int]]:
    """(label, first word) of every place where a phrase's words stand consecutively."""
    line = b" " + b" ".join(found) + b" "
    out = []
    for phrase, label in phrases.items():
        at = line.find(phrase)
        while at >= 0:
            out.append((label, line.count(b" ", 0, at)))
            at = line.find(phrase, at + 1)
    return out


def paragraphs(text: str) -> list[str]:
    """The paragraphs of a licence text; short ones are joined to the next, or the last to the one before."""
    out, short = [], ""
    for part in re.split(r"\n\s*\n", text.strip()):
        short = f"{short}\n{part}".strip()
        if len(set(byte_words(short))) >= PARAGRAPH_WORDS:
            out.append(short)
            short = ""
    if short:
        out.append(f"{out.pop()}\n{short}" if out else short)
    return out


def standard_templates() -> dict[str, list[str]]:
    """For each label its short notices and every paragraph of the licence texts ``licenses/<label>[.<version>].txt``."""
    out = {label: [notice] for label, notice in NOTICES.items()}
    for label, name in CREATIVE_COMMONS.items():
        out[label] = [f"licensed under a Creative Commons {name} {version} License" for version in CC_VERSIONS]
    for path in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        out.setdefault(path.name.split(".")[0], []).extend(paragraphs(path.read_text("utf-8")))
    return out


def closest(blocks: list[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """The blocks without those that another label meets better, or as well by a longer template, at the same place.

    Two blocks are at the same place if they share more than half of the shorter one.  So a notice gets the label
    of its own licence only, not also those of licences whose names have a word more or less.
    """
    kept: list[tuple[str, int, int, float]] = []
    for label, first, length, share in sorted(blocks, key=lambda b: (-b[3], -b[2], b[1], b[0])):
        if not any(other != label and 2 * (min(first + length, start + size) - max(first, start)) > min(length, size)
                   for other, start, size, _ in kept):
            kept.append((label, first, length, share))
    return sorted(kept, key=lambda b: (b[1], b[0]))


class TemplateIndex:
    """Templates by the words of their prefixes, for one order of rarity and one threshold."""

    def __init__(self, templates: Mapping[str, Sequence[str]], frequency: Mapping[bytes, int], containment: float = CONTAINMENT):
        self.entries: dict[bytes, list[tuple[tuple[str, int], frozenset, int, int]]] = {}
        for name, text in (((label, k), text) for label, texts in templates.items() for k, text in enumerate(texts)):
            found = byte_words(text)
            ordered = sorted(set(found), key=lambda w: (frequency.get(w, 0), w))
            needed = math.ceil(containment * len(ordered) - 1e-9)
            for word in ordered[:len(ordered) - needed + 1]:
                self.entries.setdefault(word, []).append((name, frozenset(ordered), len(found), needed))

    def blocks(self, found: list[bytes]) -> list[tuple[str, int, int, float]]:
        """(label, first word, length, containment): for each template, every stretch of blocks that meet the threshold, by its best block.

        A block is as many consecutive words as the template has, or the whole text if that is shorter.
        """
        hits: dict[tuple[str, int], dict[int, tuple[float, int]]] = {}
        if not self.entries.keys().isdisjoint(found):
            for at, word in enumerate(found):
                for name, wanted, length, needed in self.entries.get(word, ()):
                    if len(wanted.intersection(found[max(0, at - length + 1):at + length])) < needed:
                        continue                         # no block around this word can meet enough
                    for first in range(max(0, at - length + 1), max(0, min(at, len(found) - length)) + 1):
                        if first not in hits.setdefault(name, {}):
                            met = len(wanted.intersection(found[first:first + length]))
                            hits[name][first] = met / len(wanted) if met >= needed else 0.0, length
        out = []
        for (label, _), starts in hits.items():
            best = None
            for first in [*sorted(s for s, (share, _) in starts.items() if share), None]:
                if best and (first is None or first > last + 1):
                    out.append((label, best[1], min(starts[best[1]][1], len(found)), best[0]))
                    best = None
                if first is not None:
                    best, last = max(best or (0.0, 0), (starts[first][0], first), key=lambda x: x[0]), first
        return out


def word_frequency(docs: DataFrame, wanted: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How often each of the ``wanted`` words stands in the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found = byte_words(text.as_py())
                if not wanted.isdisjoint(found):
                    counts.update(filter(wanted.__contains__, found))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    rows = docs.select(text_col).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r.word): r.n for r in rows}


def scan(docs: DataFrame, phrases: Mapping[str, str] | None = None, templates: Mapping[str, str | Sequence[str]] | None = None,
         containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``phrases`` and ``blocks`` found, with their places.

    Null texts have no words.  Repeated rows give repeated results, an empty table gives none.
    """
    ensure_utc(docs.sparkSession)
    named = {b" " + b" ".join(byte_words(p)) + b" ": label for p, label in (PHRASES if phrases is None else phrases).items()}
    templates = {label: [texts] if isinstance(texts, str) else texts
                 for label, texts in (standard_templates() if templates is None else templates).items()}
    frequency = word_frequency(docs, {w for texts in templates.values() for text in texts for w in byte_words(text)}, text_col)
    index = TemplateIndex(templates, frequency, containment)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = byte_words(text.as_py())
                rows.append({"n_words": len(found),
                             "phrases": [{"label": a, "first_word": b} for a, b in phrase_places(found, named)],
                             "blocks": [dict(zip(("label", "first_word", "n_words", "containment"), x)) for x in closest(index.blocks(found))]})
            kinds = pa.struct([
                ("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))),
                ("blocks", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                                               ("containment", pa.float64())])))])
            yield pa.RecordBatch.from_arrays([batch.column(0), *pa.array(rows, kinds).flatten()],
                                             [id_col, "n_words", "phrases", "blocks"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"{id_col} {kind}, {FOUND}")
