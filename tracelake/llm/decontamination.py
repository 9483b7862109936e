"""Benchmark passages in a corpus, found through a positional inverted index.

The index holds (term, document, position) for terms of the benchmark.  Common terms would fill it, so
each phrase is looked up by its two rarest terms only.  Their position lists are shifted by where the
terms stand in the benchmark item and intersected: what remains are places where both stand at the
right distance.  Those few are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.texts import materialize, sendable, with_row_keys, without_keys, words

PHRASE_WORDS = 10
SENT_TERM_BYTES = 16 << 20


def benchmark_terms(items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """(item, at, term, width): every word of every item with its place, and the item's phrase length."""
    return (items.where(F.size("item_words") > 0)
            .select("item", F.least(F.size("item_words"), F.lit(phrase_words)).alias("width"), F.posexplode("item_words").alias("at", "term")))


def rarest_terms(terms: DataFrame, frequency: DataFrame, per_phrase: int = 2) -> DataFrame:
    """(item, at, term, width): the places that are among the ``per_phrase`` rarest of some phrase.

    ``frequency(term, n)`` counts the terms in the corpus.  A phrase with a term that the corpus lacks
    cannot occur, so its places are left out.
    """
    counted = terms.join(frequency, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    phrases = (counted.withColumn("first", F.explode(F.sequence(F.col("at") - F.col("width") + 1, F.col("at"))))
               .groupBy("item", "width", "first").agg(F.sort_array(F.collect_list(F.struct("n", "at", "term"))).alias("places"))
               .where((F.size("places") == F.col("width")) & (F.col("places")[0]["n"] > 0)))
    return (phrases.select("item", "width", F.explode(F.slice("places", 1, per_phrase)).alias("place"))
            .select("item", "width", "place.at", "place.term").distinct())


def postings(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The positional index (term, doc, position) of the corpus, for the given ``terms``.

    Terms of up to ``SENT_TERM_BYTES`` in all are sent to every task, which spares a shuffle of all words.
    """
    wanted = materialize(terms.select("term").distinct())
    size = wanted.agg(F.sum(F.octet_length("term") + 32)).first()[0] or 0
    return (docs.select(F.col(id_col).alias("doc"), F.posexplode(words(F.col(text_col))).alias("position", "term"))
            .join(F.broadcast(wanted) if size <= SENT_TERM_BYTES else wanted, "term"))


def aligned_places(index: DataFrame, places: DataFrame, slack: int = 0) -> DataFrame:
    """(doc, item, shift): where rarest terms of an item stand in a document as they do in the item.

    ``shift`` is where the item's first word would stand.  With a ``slack``, terms match too when they
    stand up to that many words from their place; each neighbourhood is then returned by its lowest shift.
    """
    shift = F.col("position") - F.col("at")
    found = index.join(places, "term").select("doc", "item", "width", "at", shift.alias("shift"))
    if slack:
        found = (found.withColumn("cell", F.explode(F.array(F.floor(F.col("shift") / (slack + 1)), F.floor(F.col("shift") / (slack + 1)) + 1)))
                 .groupBy("doc", "item", "width", "cell").agg(F.collect_set("at").alias("ats"), F.min("shift").alias("shift")))
    else:
        found = found.groupBy("doc", "item", "width", "shift").agg(F.collect_set("at").alias("ats"))
    return found.where(F.size("ats") >= F.least(F.lit(2), "width")).select("doc", "item", "shift").distinct()


def _index_and_places(docs: DataFrame, benchmark: DataFrame, phrase_words: int, id_col: str, text_col: str,
                      item_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    items = materialize(benchmark.select(F.col(item_col).cast("string").alias("item_id"), words(F.col("text")).alias("item_words"))
                        .distinct().withColumn("item", F.xxhash64("item_id", "item_words")))
    terms = benchmark_terms(items, phrase_words)
    frequency = postings(docs, terms, id_col, text_col).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    places = materialize(rarest_terms(terms, frequency))
    return items, places, postings(docs, places, id_col, text_col)


def proximity_matches(docs: DataFrame, benchmark: DataFrame, slack: int = 3, phrase_words: int = PHRASE_WORDS,
                      id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """(doc, item_id, shift): loose matches, where rare terms of a phrase stand within ``slack`` words of their places."""
    items, places, index = _index_and_places(docs, benchmark, phrase_words, id_col, text_col, item_col)
    return aligned_places(index, places, slack).join(items.select("item", "item_id"), "item").drop("item")


def phrase_matches(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", candidates_only: bool = False) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``n_hit`` and ``item_ids``.

    With ``candidates_only``, documents in which no phrase can stand are left out before their text is read.

    A phrase is ``phrase_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter.  ``n_hit`` counts the document's words that lie in an occurrence of any phrase, ``item_ids``
    are the items with such phrases, sorted as text.  Null texts have no words, and items without words
    or without id match nothing by name (the words of an item without id still count as hit).  Repeated
    items count once.  Rows that repeat a document's id share the matches that hold in their own text.
    """
    items, places, index = _index_and_places(docs, benchmark, phrase_words, id_col, text_col, item_col)
    # An item that occurs many times in a long text is listed once, with all its places.
    found = aligned_places(index, places).groupBy("doc", "item").agg(F.collect_list("shift").alias("shifts"))
    candidates = found.join(items, "item").groupBy("doc").agg(F.collect_list(F.struct("item_id", "item_words", "shifts")).alias("candidates"))
    candidates = sendable(candidates, 64 + F.octet_length(F.to_json("candidates")))
    narrow = docs.select(F.col(id_col), F.col(text_col))
    rows = narrow.join(candidates, narrow[id_col].eqNullSafe(candidates["doc"]), "inner" if candidates_only else "left")
    rows = rows.select(id_col, words(F.col(text_col)).alias("doc_words"), "candidates")

    def hit(candidate: Column, shift: Column) -> Column:
        """The document positions of those of an item's phrases that stand at this shift."""
        length = F.size(candidate["item_words"])
        width = F.least(length, F.lit(phrase_words))
        low, high = F.greatest(F.lit(0), -shift), F.least(length, F.size("doc_words") - shift) - width
        firsts = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
        same = F.filter(firsts, lambda k: F.slice(candidate["item_words"], k + 1, width) == F.slice("doc_words", k + shift + 1, width))
        return F.flatten(F.transform(same, lambda k: F.sequence(k + shift, k + shift + width - 1)))

    def matched(candidate: Column) -> Column:
        return F.struct(candidate["item_id"].alias("item_id"), F.flatten(F.transform(candidate["shifts"], lambda shift: hit(candidate, shift))).alias("hit"))

    none = F.array().cast("array<struct<item_id:string,hit:array<int>>>")
    rows = rows.withColumn("found", F.coalesce(F.filter(F.transform("candidates", matched), lambda x: F.size(x["hit"]) > 0), none))
    return rows.select(
        id_col, F.size("doc_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten("found.hit"))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.array_compact("found.item_id"))).alias("item_ids"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", key: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that hold no phrase of the benchmark, with all their columns."""
    keyed, name = with_row_keys(docs, key)
    found = phrase_matches(keyed, benchmark, id_col=name, text_col=text_col, candidates_only=True)
    return without_keys(keyed, name, found.where("n_hit > 0").select(name))
