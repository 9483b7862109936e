"""Benchmark phrases and repeated byte strings against plain searches, on made-up texts."""

from __future__ import annotations

from collections import Counter

from tests.llm.corpus import SCHEMA, documents, made_up_texts, words
from tracelake.llm import decontamination, repeated_text


def test_phrases(spark):
    texts = made_up_texts()
    items = [(1, texts[2]), (2, " ".join(texts[3].split()[5:25]) + " new words"), (3, "one"), (4, None), (5, "!!"), (6, texts[-1]), (6, texts[-1]), (None, texts[5])]
    docs, benchmark = documents(spark), spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.doc_id: r for r in decontamination.phrase_matches(docs, benchmark).collect()}
    for doc_id, text in enumerate(texts):
        doc, hit, names = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            n = min(10, len(item))
            for k in range(len(item) - n + 1 if n else 0):
                for at in range(len(doc) - n + 1):
                    if doc[at:at + n] == item[k:k + n]:
                        hit.update(range(at, at + n))
                        names.add(item_id)
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(doc), len(hit), sorted(str(i) for i in names if i))


def test_proximity_allows_a_changed_word(spark):
    phrase = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = spark.createDataFrame([(1, phrase.replace("zeta", "zeta more")), (2, "alpha kappa")], "doc_id bigint, text string")
    found = decontamination.proximity_matches(docs, spark.createDataFrame([(7, phrase)], "item_id bigint, text string"))
    assert {(r.doc, r.item_id) for r in found.collect()} == {(1, "7")}


def removed(texts: list[bytes], n: int, keep_first: bool) -> list[bytes]:
    counts = Counter(t[i:i + n] for t in texts for i in range(len(t) - n + 1))
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - n + 1):
            window = text[i:i + n]
            if counts[window] > 1 and (not keep_first or window in seen):
                gone[i:i + n] = b"\1" * n
            seen.add(window)
        out.append(bytes(c for c, g in zip(text, gone) if not g))
    return out


def test_repeats(spark, monkeypatch):
    docs, texts = documents(spark), [(t or "").encode() for t in made_up_texts()]
    for n, keep_first, limit in ((400, False, 1000), (400, True, 1000), (120, True, 1000), (120, False, 2)):
        monkeypatch.setattr(repeated_text, "SORTED_BLOCKS", limit)
        found = {r.doc_id: bytes(r.kept) for r in repeated_text.without_repeats(docs, n, keep_first).collect()}
        assert [found[i] for i in range(len(texts))] == removed(texts, n, keep_first)


def test_previous_factors():
    text = b"abcabcabdabc$$$$"
    suffixes = [text[i:i + 4] for i in range(12)]
    common = lambda a, b: next((k for k in range(4) if a[k] != b[k]), 4)
    assert repeated_text.previous_factors(suffixes, list(range(12))) == [
        max((common(suffixes[j], suffixes[i]) for j in range(i)), default=0) for i in range(12)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_text.without_repeats(none).count() == 0
    assert decontamination.phrase_matches(none, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
