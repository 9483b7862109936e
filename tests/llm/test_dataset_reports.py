"""Dataset manifest, filter audit and language identification against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from tests.llm.corpus import SCHEMA, documents
from tracelake.llm import filter_audit, language_id, manifest

FIELDS = ("doc_id", "source", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, fields) -> str:
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in fields))


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    steps = []
    for nodes in tree[:-1]:
        run = at - at % 3
        steps.append((nodes[run:at], nodes[at + 1:run + 3]))
        at //= 3
    return steps


def expected_proofs(rows) -> set[tuple]:
    """(id, leaf, subroot, root, digest of the siblings, folded root) of every row; ``received`` is what came back as text."""
    sources: dict = {}
    for row in rows:
        sources.setdefault(row.source, []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        sources[name].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, FIELDS)))
    trees = {name: levels([leaf(r, FIELDS) for r in sources[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    found = set()
    for k, name in enumerate(names):
        for at, row in enumerate(sources[name]):
            steps = siblings(trees[name], at) + siblings(top, k)
            folded = leaf(row, ("doc_id", "source", "received"))
            for before, after in steps:
                folded = digest(*before, folded, *after)
            found.add((row.doc_id, trees[name][0][at], trees[name][-1][0], top[-1][0], digest(*(x for a, b in steps for x in a + b)), folded))
    return found


def test_proofs_of_every_row(spark):
    # One source has more rows than a builder takes at once; others have one row, no name or an accented one.
    rows = [(i, "big", f"row {i}") for i in range(2000)] + [(i, "small", None if i % 5 else "") for i in range(20)]
    rows += [(7, None, "x\ny"), (None, "é", "no id"), (1, "z", "alone"), (1, "twice", "same"), (1, "twice", "same"), (1, "twice", "other")]
    docs = (spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(7).withColumns({"tree": F.lit(1), "row": F.lit("r")})
            .withColumn("received", F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))))
    found = manifest.check_received(docs, FIELDS, ("doc_id", "source", "received")).collect()
    assert len(found) == len(rows)
    assert {tuple(r)[:-1] for r in found} == expected_proofs(docs.collect())
    assert all(r.verified == (r.folded_root == r.root) for r in found) and {r.verified for r in found} == {True, False}


def test_log_positions_follow_completion_order():
    for total in (1, 2, 3, 8, 9, 10, 26, 27, 80, 81):
        depth = next(k for k in range(6) if 3 ** k >= total)
        log, tree = manifest.build_log([str(k) for k in range(total)], depth), levels([str(k) for k in range(total)])
        places = {manifest.log_position(level, k, total): node for level, nodes in enumerate(tree) for k, node in enumerate(nodes)}
        assert [places[k] for k in range(len(log))] == log and len(places) == len(log)


def test_every_filter_order(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["AB", "cd", "e#", "long", "w%d" % rng.randrange(400)]) for _ in range(rng.choice((0, 5, 99, 100, 130)))) for _ in range(60)]
    texts += ["x " * 120, "", None, " ", "A B " * 30_000, " ".join(f"w{k}" for k in range(150))] * 2 + texts[:20]
    rows = [(None if i == 3 else min(i, 75), t, (None, "", "fr", "de")[i % 4]) for i, t in enumerate(texts)]
    labels = [(i, i % 3 % 2, i % 5 % 2) for i in range(0, 70, 2)] + [(4, 1, 0), (None, 1, 1), (900, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumns({"mask": F.lit(1), "part": F.lit("p")})
    masks = filter_audit.failure_masks(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_orders(masks).collect()}

    good, toxic = ({i for i, *marks in labels if i is not None and marks[k]} for k in (0, 1))
    first: dict = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    parts: dict = {}
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 re.search(r"[#$%&*|]", text), i is not None and i > first[text])
        parts.setdefault(lang or "", []).append(({k for k, f in zip("ABCDE", fails) if f}, i in good, i in toxic))
    expected, shapley = {}, Counter()
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                shapley[part, letter] += len(gone)
                expected[part, "".join(order), step] = (len(left), len(gone), sum(letter in d[0] for d in docs) - len(gone),
                                                        sum(d[0] == {letter} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone))
    assert found == {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}


def test_languages_of_unseen_texts(spark):
    # Two made-up languages that share no syllable, but some letters.
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["né", "sta", "vor", "ul"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 5))).title() for _ in range(n))
    rows = [(lang, text(lang, rng.randint(1, 80))) for lang in ("aa", "bb") for _ in range(60)] + [(None, text("aa", 9)), ("bb", None), ("aa", "")]
    model = language_id.fit(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["aa", "bb"]
    unseen = [(k, text(("aa", "bb")[k % 2], 1 + k)) for k in range(40)] + [(40, None), (41, ""), (42, "12 !? 3"), (None, text("bb", 9)), (44, text("aa", 60_000)), (44, "STA-vor")]
    found = language_id.identify(spark.createDataFrame(unseen, "doc_id bigint, text string").withColumn("letters", F.lit("x")), model).collect()
    assert [r.lang_pred for r in found] == ["aa", "bb"] * 20 + ["und"] * 3 + ["bb", "aa", "bb"]
    assert all(0 <= r.score <= 1 for r in found)


def test_back_off_reads_the_longest_known_pieces():
    model = language_id.LanguageModel(["x", "y"], {"cat": (-1.0, -9.0)}, {" ca": (-2.0, -8.0), "at ": (-4.0, -6.0), "z": (-7.0, -3.0)})
    assert model.word_scores("cat") == (-1.0, -9.0)
    assert model.word_scores("cabat") == (-3.0, -7.0)      # no piece of five or four characters is known, two of three are
    assert model.word_scores("oz") == (-7.0, -3.0)
    assert model.word_scores("q") == (0.0, 0.0)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.prove_rows(none, FIELDS).count() == 0
    assert filter_audit.audit_orders(filter_audit.failure_masks(none, spark.createDataFrame([], "doc_id bigint, quality int, toxic int"))).count() == 0
    model = language_id.fit(none)
    assert language_id.identify(none, model).count() == 0
    assert {(r.lang_pred, r.score) for r in language_id.identify(documents(spark), model).collect()} == {("und", 0.0)}
