"""Toxicity scores that see through leetspeak, spacing and repeated letters.

Disguised text is taken for the output of a noisy channel.  Each of its characters may stand for a few
letters or for nothing, and words may begin and end between any two, which gives a lattice; the Viterbi
algorithm finds the most likely words in it under a model of the corpus's words and characters.  They are
scored by words and word beginnings that mark toxic documents in the labelled rows.

Only places whose characters can spell a marked word at all are decoded, as others cannot change the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.texts import materialize, sendable, stored, with_row_keys, without_keys
from tracelake.session import ensure_utc

LEARNED_WORDS = 50_000         # the most frequent words of labelled documents, for the character model
MIN_EVIDENCE = 25.0            # log-likelihood ratio from which a feature counts
MIN_WEIGHT = 1.0               # and how much more common (log) it must be in toxic documents
# What a sign may stand for in leetspeak.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
        "|": "il", "+": "t", "(": "c", "€": "e"}
# Log-probabilities of what a disguise does: a sign for a letter, a repeated letter, a space or sign inside a
# word, two words without a space; and of a word that the corpus model does not know.
SIGN, REPEAT, GAP, GLUED, UNKNOWN = -0.5, -0.7, -2.5, -8.0, -4.0
_STRIP = ".,;:!?%#&*|\"'()[]{}<>«»“”-_~+="


@dataclass
class CharacterModel:
    """Log-probabilities of known words, and of a character after the two before it, with unseen ones backed off.

    Two ^ stand before a word and a line end after it.
    """

    triples: Counter = field(default_factory=Counter)
    pairs: Counter = field(default_factory=Counter)
    singles: Counter = field(default_factory=Counter)
    words: dict[str, float] = field(default_factory=dict)
    beginnings: set[str] = field(default_factory=set)
    known: dict[str, float] = field(default_factory=dict)

    @classmethod
    def learn(cls, words: Mapping[str, int]) -> CharacterModel:
        total = sum(words.values())
        model = cls(words={word: math.log(n / total) for word, n in words.items()},
                    beginnings={word[:n] for word in words for n in range(1, len(word) + 1)})
        for word, n in words.items():
            marked = f"^^{word}\n"
            for i in range(2, len(marked)):
                model.triples[marked[i - 2:i + 1]] += n
                model.pairs[marked[i - 2:i]] += n
                model.singles[marked[i]] += n
        return model

    def logp(self, before: str, char: str) -> float:
        value = self.known.get(before + char)
        if value is None:
            base = (self.singles[char] + 0.1) / (self.singles.total() + 100)
            value = self.known[before + char] = math.log((self.triples[before + char] + 2 * base) / (self.pairs[before] + 2))
        return value


def restored(text: str, model: CharacterModel) -> list[str]:
    """The most likely words behind a disguised text of any length.

    A letter stands for itself or, if it repeats the one before, for nothing; a sign stands for what it looks
    like; spaces and other signs stand for nothing or part two words.  Words may also meet without a space.
    """
    # A state is the beginning of a known word, or ^ and the last two characters of any other word; the empty
    # state lies between words.  Each has the score of its best path and that path's letters as a linked list.
    paths: dict[str, tuple[float, tuple | None]] = {"": (0.0, None)}
    last = ""
    for char in text:
        letters = [(x, SIGN) for x in LEET.get(char, "")] or ([(char, 0.0)] if char.isalnum() else [])
        after: dict[str, tuple[float, tuple | None]] = {}

        def reach(state: str, score: float, path: tuple | None, after: dict = after) -> None:
            if state not in after or score > after[state][0]:
                after[state] = score, path

        for state, (score, path) in paths.items():
            if not char.isalnum() or char == last:
                reach(state, score + (0.0 if not state else REPEAT if char == last else GAP), path)
            for letter, cost in letters:
                new, longer = score + cost, (letter, path)
                if state[:1] != "^" and state + letter in model.beginnings:
                    reach(state + letter, new, longer)
                if not state:
                    reach("^^" + letter, new + UNKNOWN + model.logp("^^", letter), longer)
                elif state[0] == "^":
                    reach("^" + (state[1:] + letter)[-2:], new + model.logp(state[1:], letter), longer)
        ends = [(score + (model.logp(state[1:], "\n") if state[0] == "^" else model.words[state]), path)
                for state, (score, path) in (after if char.isalnum() else paths).items()
                if state and (state[0] == "^" or state in model.words)]
        if ends:
            score, path = max(ends, key=lambda x: x[0])
            reach("", score + (GLUED if char.isalnum() else 0.0), (" ", path))
        paths, last = after, char if letters else last
    _, path = max(((score + (0.0 if not state else model.logp(state[1:], "\n") if state[0] == "^" else model.words.get(state, -math.inf)), path)
                   for state, (score, path) in paths.items()), key=lambda x: x[0])
    out = []
    while path:
        letter, path = path
        out.append(letter)
    return "".join(reversed(out)).split()


@cache
def _shapes() -> np.ndarray:
    """For every character the letter that it may stand for, one for all that look alike; 0 for what may stand for nothing."""
    table = np.fromiter((i if chr(i).isalnum() else 0 for i in range(0x110000)), np.uint32, 0x110000)
    for sign, letters in LEET.items():
        table[ord(sign)] = ord(letters[0])
    table[ord("l")] = ord("i")
    return table


# Signs that may stand for a letter or, like other signs, for nothing.
_OPEN_SIGNS = [sign for sign in LEET if not sign.isalnum()]
_IS_OPEN = np.zeros(0x110000, bool)
_IS_OPEN[[ord(sign) for sign in _OPEN_SIGNS]] = True


def _shaped(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The characters of a text that may be letters: their shapes, their places and the characters."""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    shapes = _shapes()[chars]
    places = np.flatnonzero(shapes)
    return shapes[places], places, chars[places]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        new[1:] |= column[1:] != column[:-1]
    return new


def outline(text: str) -> tuple[str, np.ndarray]:
    """What all disguises of a text have in common: its letters' shapes without gaps and repetitions, and their places."""
    shapes, places, _ = _shaped(text)
    new = _changes(shapes)
    return shapes[new].tobytes().decode("utf-32-le"), places[new]


class Outlines:
    """Finds where a text's outline has that of a marked word; a table of hashed first letters leaves few places to compare."""

    def __init__(self, names: Collection[str]):
        self.words = {name for name in names if not name.endswith("-")}
        self.shapes = {outline(name.rstrip("-"))[0] for name in names} - {""}
        self.beginnings = {shape[:n] for shape in self.shapes for n in range(1, len(shape) + 1)}
        self.longest = max(map(len, self.shapes), default=0)
        self.lengths: dict[str, set[int]] = {}
        self.starts: dict[int, np.ndarray] = {}
        # Hashes of the first one to three letters, for places where a sign follows them.
        self.openings = {width: np.zeros(1 << 20, bool) for width in (1, 2, 3)}
        for shape in self.shapes:
            width, letters = min(len(shape), 4), np.frombuffer(shape.encode("utf-32-le"), np.uint32)
            self.lengths.setdefault(shape[:width], set()).add(len(shape))
            self.starts.setdefault(width, np.zeros(1 << 20, bool))[self._hashes(letters, width)[0]] = True
            for n in range(1, min(len(shape), 3) + 1):
                self.openings[n][self._hashes(letters, n)[0]] = True

    @staticmethod
    def _hashes(letters: np.ndarray, width: int) -> np.ndarray:
        n = max(0, len(letters) - width + 1)
        hashes = np.zeros(n, np.uint32)
        for k in range(width):
            hashes *= np.uint32(0x9E3779B1)
            hashes += letters[k:k + n]
        return hashes * np.uint32(0x85EBCA6B) >> np.uint32(12)

    def find(self, text: str) -> list[tuple[int, int]]:
        """First and last character of each place, by the longest marked word that can start there."""
        shaped = _shaped(text)
        new = _changes(shaped[0])
        letters, places = shaped[0][new], shaped[1][new]
        shape = letters.tobytes().decode("utf-32-le")
        longest: dict[int, int] = {}
        for width, starts in self.starts.items():
            for at in np.flatnonzero(starts[self._hashes(letters, width)]).tolist():
                for n in self.lengths.get(shape[at:at + width], ()):
                    if n > longest.get(at, 0) and at + n <= len(shape) and shape[at:at + n] in self.shapes:
                        longest[at] = n
        found = {int(places[at]): int(places[at + n - 1]) for at, n in longest.items()}
        for first, last in self.between_signs(*shaped) if any(sign in text for sign in _OPEN_SIGNS) else ():
            found[first] = max(last, found.get(first, 0))
        return sorted(found.items())

    def between_signs(self, shapes: np.ndarray, places: np.ndarray, chars: np.ndarray) -> list[tuple[int, int]]:
        """The places near signs such as ``!`` or ``(`` whose outline has a marked word if any of these signs stand for nothing."""
        signs = _IS_OPEN[chars]
        new = _changes(shapes, signs)
        shapes, places, signs = shapes[new], places[new], signs[new]
        signs_at, edges = np.flatnonzero(signs), np.zeros(len(shapes) + 1, int)
        np.add.at(edges, np.maximum(signs_at - self.longest, 0), 1)
        np.add.at(edges, np.minimum(signs_at + self.longest, len(shapes)), -1)
        near = np.cumsum(edges)[:-1] > 0
        # A marked word starts with its first four letters, or with fewer that a sign follows.
        starting = np.zeros(len(shapes), bool)
        for width, starts in self.starts.items():
            hits = starts[self._hashes(shapes, width)]
            starting[:len(hits)] |= hits
        for width, back in ((1, 0), (1, 1), (2, 2), (3, 3)):
            at = signs_at[signs_at >= back] - back
            starting[at] |= self.openings[width][self._hashes(shapes, width)[at]]
        starting &= near
        firsts, near, starting, signs = np.flatnonzero(starting).tolist(), near.tobytes() + b"\0", starting.tobytes(), signs.tobytes()
        out, at = [], 0
        for first in firsts:
            if first < at:
                continue
            at, begun = first, {}
            while near[at] and (begun or starting[at]):
                letter = chr(shapes[at])
                # The beginnings of marked words that end here, each with its latest start.
                after = dict(begun) if signs[at] else {}
                for beginning, start in (*begun.items(), ("", int(places[at]))) if starting[at] else begun.items():
                    longer = beginning if beginning[-1:] == letter else beginning + letter
                    if longer in self.beginnings and start >= after.get(longer, -1):
                        after[longer] = start
                        if longer in self.shapes:
                            out.append((start, int(places[at])))
                begun, at = after, at + 1
        return out


def restored_words(text: str, model: CharacterModel, marked: Outlines, known: dict[str, list[str]]) -> set[str]:
    """The distinct lower-case words of a text, and those behind disguises whose outline has a ``marked`` one.

    ``known`` remembers restorations.
    """
    tokens = text.lower().split()
    out = {word.strip(_STRIP) for word in set(tokens)}
    text, done = " ".join(tokens), 0
    for first, last in marked.find(text):
        if last < done:
            continue
        # Whole words around the place, the next one if a beginning may go on in it, and one-letter words beside them.
        start, end = text.rfind(" ", 0, first) + 1, text.find(" ", last) % (len(text) + 1)
        if text[start:end].strip(_STRIP) not in marked.words and not any(map(str.isalnum, text[last + 1:end])):
            end = text.find(" ", end + 1) % (len(text) + 1)
        while start > 1 and (start == 2 or text[start - 3] == " "):
            start -= 2
        while end < len(text) - 1 and text[end + 2:end + 3] in ("", " "):
            end += 2
        part, done = text[start:end], end
        if part not in known:
            if len(known) > 300_000:
                known.clear()
            known[part] = restored(part, model)
        out.update(known[part])
    return out


def features(word: str) -> list[str]:
    """A word and its beginnings of four to six letters."""
    return [word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) > n)]


@dataclass
class ToxicityModel:
    """Character model, weight of each marked word or beginning, and the logistic curve over their sum."""

    characters: CharacterModel
    weights: dict[str, float]
    slope: float = 1.0
    base: float = -3.0

    @cached_property
    def openings(self) -> set[str]:
        """The first four letters of what is marked; few words share them."""
        return {name[:4] for name in self.weights}

    def evidence(self, words: set[str]) -> float:
        """Sum over distinct words of the strongest weight that the word has."""
        weights, openings = self.weights, self.openings
        return sum(max(weights.get(name, 0.0) for name in features(word)) for word in words if word[:4] in openings)

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.base + self.slope * evidence))))


def _logistic(points: DataFrame) -> tuple[float, float]:
    """Slope and base of a slightly damped logistic regression of ``toxic`` on ``evidence``, by Newton's method.

    Spark adds up every step over all points; equal ones are counted first.
    """
    toxic = (F.col("toxic") != 0).cast("double")
    points = materialize(points.groupBy(F.round("evidence", 9).alias("x"), toxic.alias("y")).agg(F.count(F.lit(1)).alias("n")))
    x, y, n, w = F.col("x"), F.col("y"), F.col("n"), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.lit(float(w[0])) * x + F.lit(float(w[1]))))))
        spread = n * p * (1 - p)
        xx, x1, one, gx, g1 = points.agg(*map(F.sum, (spread * x * x, spread * x, spread, n * (y - p) * x, n * (y - p)))).first()
        step = np.linalg.solve([[xx + 0.1, x1], [x1, one + 0.01]], np.array((gx, g1)) - w * (0.1, 0.01))
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(max(w[0], 0.0)), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from all rows of ``labels(id, label)``.

    Features are counted by Spark; only those with enough evidence and the most frequent words come to the driver.  Places with the same two words on either side count once:
    copies and shared passages say nothing new about their words.  Without toxic rows every text scores close to 0.
    """
    ensure_utc(docs.sparkSession)
    given = labels.select(id_col, F.col(label_col).cast("int").alias("toxic")).dropna()
    labelled = stored(docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                      .join(sendable(given, 16), id_col).select("toxic", "text"), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                plain = {w for w in (x.strip(_STRIP) for x in set(text.as_py().lower().split())) if w.isalpha()}
                for name in {"", *(f for word in plain for f in features(word))}:
                    counts.setdefault(name, [0, 0])[toxic != 0] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts)), *(pa.array([c[k] for c in counts.values()], pa.int64()) for k in (0, 1))],
                ["feature", "clean", "toxic"])

    counted = materialize(labelled.mapInArrow(count, "feature string, clean bigint, toxic bigint")
                          .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    totals = counted.where("feature = ''").first()
    common = counted.where("feature != '' AND feature NOT LIKE '%-'").select("feature", (F.col("clean") + F.col("toxic")).alias("n"))
    words = {r.feature: r.n for r in common.orderBy(F.desc("n"), "feature").limit(LEARNED_WORDS).collect()}
    characters = CharacterModel.learn(words)
    if totals is None or not totals.toxic:
        return ToxicityModel(characters, {})
    share = totals.toxic / (totals.toxic + totals.clean)
    part = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)

    def gain(toxic: Column) -> Column:
        n = F.col("clean") + toxic
        return 2 * (part(toxic, n * share) + part(F.col("clean"), n * (1 - share)))

    weight = F.log((F.col("toxic") + 0.5) / (totals.toxic + 1)) - F.log((F.col("clean") + 0.5) / (totals.clean + 1))
    marked = materialize(counted.where("feature != ''").select("feature", "clean", "toxic", gain(F.col("toxic")).alias("gain"), weight.alias("weight"))
                         .where((F.col("gain") >= MIN_EVIDENCE) & (F.col("weight") > MIN_WEIGHT)).orderBy(F.desc("gain"), "feature").limit(LEARNED_WORDS))
    settings = _settings(labelled.where("toxic != 0"), {r.feature for r in marked.select("feature").collect()})
    marked = marked.join(settings, "feature").where(gain(F.least("toxic", "settings")) >= MIN_EVIDENCE)
    model = ToxicityModel(characters, {r.feature: r.weight for r in marked.select("feature", "weight").collect()})
    model.slope, model.base = _logistic(_evidence(labelled, model, "toxic"))
    return model


def _settings(docs: DataFrame, names: set[str]) -> DataFrame:
    """(feature, settings): between how many different pairs of words on either side each named feature stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(0):
                words = [x.strip(_STRIP) for x in text.as_py().lower().split()]
                named = {word: names.intersection(features(word)) for word in set(words)}
                for at, word in enumerate(words):
                    if named[word]:
                        around = " ".join((*words[max(0, at - 2):at], "", *words[at + 1:at + 3]))
                        found.update((name, around) for name in named[word])
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in (0, 1)], ["feature", "around"])

    return docs.select("text").mapInArrow(run, "feature string, around string").groupBy("feature").agg(F.countDistinct("around").alias("settings"))


def _evidence(docs: DataFrame, model: ToxicityModel, keep: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        marked = Outlines(model.weights)
        for batch in batches:
            values = [model.evidence(restored_words(text.as_py() or "", model.characters, marked, known)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())], [keep, "evidence"])

    return docs.select(keep, "text").mapInArrow(run, f"{keep} {docs.schema[keep].dataType.simpleString()}, evidence double")


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row: how likely the text is toxic, from 0 to 1.  Null and empty texts get the base rate."""
    ensure_utc(docs.sparkSession)
    rows = _evidence(docs.select(id_col, F.col(text_col).alias("text")), model, id_col)
    linear = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), model.base + model.slope * F.col("evidence")))
    return rows.select(id_col, (1 / (1 + F.exp(-linear))).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, id_col: str = "doc_id", text_col: str = "text", key: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    keyed, name = with_row_keys(docs, key)
    return without_keys(keyed, name, score(keyed, model, name, text_col).where(F.col("score") >= threshold).select(name))
