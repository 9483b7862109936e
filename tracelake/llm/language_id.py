"""The language of a text: known words first, then ever shorter pieces of the words that are not known.

A known word counts with the logarithm of its share among the words of each language.  An unseen one is
cut into overlapping character sequences, the longest of which some language knows; their shares stand in
for the word.  The model keeps words and sequences down to a fixed share of their language, which bounds
it at any corpus size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.texts import stored
from tracelake.session import ensure_utc

UNKNOWN = "und"
LONGEST = 5                    # characters of the longest piece of an unseen word, its ends included
SHARE = 1e-5                   # a language has at most 100,000 words and as many pieces of each length above this share
KNOWN_WORDS = 400_000          # scores of words that a task remembers
COUNTED_PARTS = 2_000_000      # pieces that a task counts before it passes them on


def letters(text: Column) -> Column:
    """Lower-cased runs of letters, separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))


def pieces(word: str, length: int) -> list[str]:
    """Overlapping character sequences of a word whose ends are marked by a space; a shorter word is one piece."""
    word = f" {word} "
    return [word[k:k + length] for k in range(max(1, len(word) - length + 1))]


@dataclass
class LanguageModel:
    """Log shares of words and pieces for each language; both tables are keyed by the text itself."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    parts: dict[str, tuple[float, ...]]

    def word_scores(self, word: str) -> tuple[float, ...]:
        """Log share of a word for every language, backing off to shorter pieces until some are known."""
        if (found := self.words.get(word)) is not None:
            return found
        for length in range(LONGEST, 0, -1):
            if found := [self.parts[p] for p in pieces(word, length) if p in self.parts]:
                return tuple(sum(shares) / len(found) for shares in zip(*found))
        return (0.0,) * len(self.languages)


class WordScores(dict):
    """Row of each word in ``table``, a matrix of scores by language that grows with the words met."""

    def __init__(self, model: LanguageModel):
        self.model, self.table = model, np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.table):
            self.table = np.concatenate((self.table, np.zeros_like(self.table)))
        self.table[row] = self.model.word_scores(word)
        return row

    def predict(self, words: list[str]) -> tuple[str, float]:
        """The likeliest language of some words and its share of the likelihood per word."""
        if not self.model.languages or not words:
            return UNKNOWN, 0.0
        if len(self) > KNOWN_WORDS:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        mean = self.table[rows].mean(axis=0)
        best = int(mean.argmax())
        return self.model.languages[best], float(1 / np.exp(mean - mean[best]).sum())


def _shares(counts: DataFrame, key: str, *kind: str) -> dict[str, tuple[float, ...]]:
    """Log share of each key among those of its ``kind`` for every language; one that lacks it gets half the least share."""
    totals = counts.groupBy("lang", *kind).agg(F.sum("n").alias("total"))
    kept = counts.join(F.broadcast(totals), ["lang", *kind]).where(F.col("n") >= SHARE * F.col("total"))
    rows = kept.select("lang", key, F.log(F.col("n") / F.col("total")).alias("share")).toArrow()
    column = {r.lang: (k, math.log(min(SHARE, 1 / r.total) / 2)) for k, r in enumerate(counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy("lang").collect())}
    missing = [low for _, low in column.values()]
    table: dict[str, list[float]] = {}
    for lang, text, share in zip(*(rows[name].to_pylist() for name in ("lang", key, "share"))):
        if text not in table:
            table[text] = missing.copy()
        table[text][column[lang][0]] = share
    return {text: tuple(shares) for text, shares in table.items()}


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the words of all ``docs`` by language; rows without text or language teach nothing."""
    ensure_utc(docs.sparkSession)
    words = (docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.explode(F.split(letters(F.col(text_col)), " ")).alias("word"))
             .where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    words = stored(words, "language_words")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int], Counter[str]] = {}
        def counted() -> pa.RecordBatch:
            rows = [(*kind, part, n) for kind, found in counts.items() for part, n in found.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.string(), pa.int64()))],
                                              ["lang", "length", "part", "n"])
        for batch in batches:
            for lang, word, n in zip(*(column.to_pylist() for column in batch.columns)):
                for length in range(1, LONGEST + 1):
                    found = counts.setdefault((lang, length), Counter())
                    for part in pieces(word, length):
                        found[part] += n
            if sum(map(len, counts.values())) > COUNTED_PARTS:
                yield counted()
        if counts:
            yield counted()

    parts = stored(words.mapInArrow(cut, "lang string, length int, part string, n bigint")
                   .groupBy("lang", "length", "part").agg(F.sum("n").alias("n")), "language_parts")
    return LanguageModel([r.lang for r in words.select("lang").distinct().orderBy("lang").collect()], _shares(words, "word"), _shares(parts, "part", "length"))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row.

    ``score`` is the language's share of the likelihood, per word, among all that the model knows.  Null
    texts and those without a letter are ``und`` with score 0, as is everything if nothing was learned.
    """
    ensure_utc(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(shared.value)
        for batch in batches:
            found = [scores.predict((text.as_py() or "").split()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [id_col, "lang_pred", "score"])

    rows = docs.select(F.col(id_col), letters(F.col(text_col)).alias("letters"))
    return rows.mapInArrow(run, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
