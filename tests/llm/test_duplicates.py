"""Exact and near duplicates against all pairs, on made-up texts."""

from __future__ import annotations

from collections import defaultdict

import xxhash

from tests.llm.corpus import FOLD, SCHEMA, documents
from tracelake.llm import components, decontamination, exact_dedup, near_dedup, toxicity
from tracelake.llm.texts import parquet_place


def test_exact_groups(spark):
    docs = documents(spark)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[(row.text or "").translate(FOLD)].append(row.doc_id)
    expected = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    found = exact_dedup.duplicate_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected and len(found) == docs.count()
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {max(ids) for ids in groups.values()}


def test_rows_without_id_or_with_a_repeated_one_are_dropped_alone(spark):
    # Made-up texts; the mild insult stands for any marked word.
    item = "seven grey herons counted every passing boat before the long winter rain began again"
    rows = [(None, "same text"), (None, "same text"), (5, "same text"), (5, "same text"), (5, "you nincompoop"), (None, "you nincompoop"),
            (7, item), (7, "a clean text"), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = lambda kept: sorted(((r.doc_id or 0, r.text) for r in kept.collect()))
    once = sorted([(5, "same text"), (5, "you nincompoop"), (7, item), (7, "a clean text")])
    assert left(exact_dedup.without_duplicates(docs)) == once
    assert left(near_dedup.without_near_duplicates(docs)) == once
    model = toxicity.ToxicityModel(toxicity.CharacterModel.learn({"you": 9, "nincompoop": 1}), {"nincompoop": 9.0})
    assert left(toxicity.without_toxic(docs, model, 0.5)) == sorted((i or 0, t) for i, t in rows if "poop" not in t)
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    assert left(decontamination.without_benchmark_text(docs, benchmark)) == sorted((i or 0, t) for i, t in rows if t != item)


def test_rows_of_a_parquet_table_are_told_apart_by_their_place(spark, tmp_path):
    rows = [(1, "same text", 7), (1, "same text", 7), (None, "same text", 7), (2, "another text altogether", 7)]
    schema = "doc_id bigint, text string, row_key int"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for without in (exact_dedup.without_duplicates, near_dedup.without_near_duplicates):
        for key in (None, parquet_place()):
            left = without(docs, key=key)
            assert left.columns == docs.columns and sorted(r.text for r in left.collect()) == ["another text altogether", "same text"]


def simhash(text: str | None) -> int:
    found = (text or "").translate(FOLD).encode().split()
    shingles = [b" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints: dict[int, int], bits: int) -> dict[int, int]:
    name = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(name[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= bits)
            changed |= low < name[a]
            name[a] = min(low, name[a])
    return name


def test_near_groups(spark):
    docs = documents(spark)
    prints = {r.doc_id: simhash(r.text) for r in docs.collect()}
    for bits in (4, 3):
        found = near_dedup.near_duplicate_groups(docs, max_bits=bits).collect()
        assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
        assert {r.doc_id: r.component_id for r in found} == reachable(prints, bits)


def test_near_links_reach_every_close_pair(spark):
    middle = 0x0123456789ABCDEF
    values = {middle, *(middle ^ 1 << a ^ 1 << b for a in range(0, 63, 9) for b in range(5, 64, 7)), middle ^ 0x1111, middle ^ 0x8000000180000001}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = near_dedup.near_links(spark.createDataFrame([(signed(v),) for v in values], "fp bigint"))
    names = {r.node: r.component for r in components.connected_components(links).collect()}
    expected = reachable({v: v for v in values}, 4)
    for a in values:
        for b in values:
            assert (names.get(signed(a), a) == names.get(signed(b), b)) == (expected[a] == expected[b])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 501), (None, 3)], "a bigint, b bigint")
    names = {r.node: r.component for r in components.connected_components(links).collect()}
    assert names == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicate_groups(none).count() == 0 == near_dedup.near_duplicate_groups(none).count()
