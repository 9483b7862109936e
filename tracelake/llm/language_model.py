"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts units: frequent words each by themselves, all others by a class of words with the
same ending.  The vectors of the two words before, weighted by their distance, are added up; their
product with a unit's vector, plus its bias, is the unit's score.  Training is by noise-contrastive
estimation on every token of all training texts: partitions train apart and are averaged on the executors after each
round.  Batched matrix products then give the normalised log-probabilities after every possible pair of
units, and scoring looks them up.  Within its class, a word has its smoothed share of all occurrences
in the training texts, so every word has a probability.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.texts import materialize
from tracelake.session import ensure_utc

END = b"\n"                    # no word holds a line break
SMOOTHING = 0.1
SENT_WORDS = 200_000           # words whose counts are sent to all tasks; the others are joined
UNIT_WORDS = 96
UNIT_ENDINGS = 95
VECTOR = 16
CONTEXT = 2
NOISE = 64
ROUNDS = 3
BATCH = 256
RATE = 0.1
_FOLD = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def tokens(text: str | None) -> list[bytes]:
    """Words between white space, A-Z lower-cased, and one end."""
    return [*(text or "").encode("utf-8", "replace").translate(_FOLD).split(), END]


def ending(word: bytes) -> bytes:
    return word[-2:]


@dataclass
class Model:
    """Parameters: vectors of units as context and as prediction, distance weights, biases."""

    context: np.ndarray
    output: np.ndarray
    distance: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray) -> Model:
        """Small vectors, and biases that give every unit its share of the training texts."""
        random = np.random.default_rng(7)
        small = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        share = np.log((counts + SMOOTHING) / (counts + SMOOTHING).sum()).astype(np.float32)
        return cls(small(len(counts) + 1, VECTOR), small(len(counts), VECTOR),
                   np.ones((CONTEXT, VECTOR), np.float32), share)

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.context, self.output, self.distance, self.bias)])

    def filled(self, values: np.ndarray) -> Model:
        parts, at = [], 0
        for x in (self.context, self.output, self.distance, self.bias):
            parts.append(values[at:at + x.size].reshape(x.shape).astype(np.float32))
            at += x.size
        return Model(*parts)

    def before(self, units: np.ndarray) -> np.ndarray:
        """The units before each unit, nearest first; one more unit stands for the time before the text."""
        padded = np.concatenate((np.full(CONTEXT, len(self.bias)), units))
        return np.stack([padded[CONTEXT - k - 1:len(padded) - k - 1] for k in range(CONTEXT)], 1)

    def summed(self, before: np.ndarray) -> np.ndarray:
        total = self.context[before[:, 0]] * self.distance[0]
        for k in range(1, CONTEXT):
            total += self.context[before[:, k]] * self.distance[k]
        return total

    def log_probabilities(self) -> np.ndarray:
        """Normalised natural log-probability of every unit (last axis) after every pair of units, the nearest first."""
        n = len(self.context)
        out = np.empty((n, n, len(self.bias)), np.float32)
        for nearest in range(n):
            pairs = np.stack((np.full(n, nearest), np.arange(n)), 1)
            scores = self.summed(pairs) @ self.output.T + self.bias
            scores -= scores.max(1, keepdims=True)
            out[nearest] = scores - np.log(np.exp(scores).sum(1, keepdims=True))
        return out


class Trainer:
    """Noise-contrastive training: tell each real unit from ``NOISE`` drawn ones, with steps scaled by past gradients."""

    def __init__(self, model: Model, noise: np.ndarray, seed: int):
        self.model, self.random = model, np.random.default_rng(seed)
        self.steps = np.cumsum(noise)
        self.log_noise = np.log(noise * NOISE).astype(np.float32)
        self.past = [np.full(x.shape, 1e-4, np.float32) for x in (model.context, model.output, model.distance, model.bias)]

    def learn_all(self, units: np.ndarray, before: np.ndarray) -> None:
        """Predict every unit once, in random order."""
        order = self.random.permutation(len(units))
        for at in range(0, len(order), BATCH):
            self.learn(units[order[at:at + BATCH]], before[order[at:at + BATCH]])

    def learn(self, units: np.ndarray, before: np.ndarray) -> None:
        m, n = self.model, len(units)
        drawn = np.minimum(np.searchsorted(self.steps, self.random.random(NOISE)), len(self.steps) - 1)
        hidden = m.summed(before)
        real = (hidden * m.output[units]).sum(1) + m.bias[units] - self.log_noise[units]
        false = hidden @ m.output[drawn].T + m.bias[drawn] - self.log_noise[drawn]
        up = 1 / (1 + np.exp(np.clip(real, -30, 30)))
        down = -1 / (1 + np.exp(np.clip(-false, -30, 30)))
        to_hidden = up[:, None] * m.output[units] + down @ m.output[drawn]
        slopes = [np.zeros_like(x) for x in (m.context, m.output, m.distance, m.bias)]
        pick = np.zeros((n, len(m.bias)), np.float32)
        pick[np.arange(n), units] = up
        slopes[1] += pick.T @ hidden
        np.add.at(slopes[1], drawn, down.T @ hidden)
        slopes[3] += pick.sum(0)
        np.add.at(slopes[3], drawn, down.sum(0))
        for k in range(CONTEXT):
            slopes[2][k] = (to_hidden * m.context[before[:, k]]).sum(0)
            seen = np.zeros((n, len(m.context)), np.float32)
            seen[np.arange(n), before[:, k]] = 1
            slopes[0] += seen.T @ (to_hidden * m.distance[k])
        for value, slope, past in zip((m.context, m.output, m.distance, m.bias), slopes, self.past):
            slope /= n
            past += slope * slope
            value += RATE * slope / np.sqrt(past)


@dataclass
class Units:
    """Numbers of units: words by themselves, endings, and one for all other words."""

    words: dict[bytes, int]
    endings: dict[bytes, int]

    def of(self, word: bytes) -> int:
        unit = self.words.get(word)
        return self.endings.get(ending(word), len(self.words) + len(self.endings)) if unit is None else unit


class _UnitMemo(dict):
    """Unit of each word, remembered."""

    def __init__(self, units: Units):
        super().__init__()
        self.units = units

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        self[word] = unit = self.units.of(word)
        return unit


def count_tokens(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts of the column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, model: Model, units: Units, noise: np.ndarray) -> Model:
    """One round: every partition trains on its own texts, and the average by tokens is returned."""
    shared = docs.sparkSession.sparkContext.broadcast((model.flat(), model, units, noise))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, model, units, noise = shared.value
        memo, trainer, seen = _UnitMemo(units), Trainer(model.filled(values.copy()), noise, 11), 0
        for batch in batches:
            texts = [np.fromiter(map(memo.__getitem__, tokens(t.as_py())), np.int64) for t in batch.column(0)]
            if not texts:
                continue
            flat, before = np.concatenate(texts), np.concatenate([trainer.model.before(x) for x in texts])
            trainer.learn_all(flat, before)
            seen += len(flat)
        if seen:
            out = trainer.model.flat().astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(out), dtype=np.int32)), pa.array(out * seen), pa.array(np.full(len(out), float(seen)))],
                                             ["at", "value", "weight"])

    rows = (docs.select("text").mapInArrow(run, "at int, value double, weight double")
            .groupBy("at").agg((F.sum("value") / F.sum("weight")).alias("value")).orderBy("at").toPandas())
    return model.filled(rows["value"].to_numpy()) if len(rows) else model


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``held_out`` is false and score all.

    Returns ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` (sum of log10 smoothed word shares) and ``score`` (log10 probability under
    the model).  Null texts are empty and consist of one end.  Repeated ids are scored row by row.
    Without training rows all words are unknown.
    """
    ensure_utc(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(text_col).alias("text"))
    training = rows.where(~F.col("held_out"))
    counts = materialize(count_tokens(training))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()

    sent = counts.orderBy(F.desc("n"), "word").limit(SENT_WORDS).toArrow()
    top = dict(zip(sent["word"].to_pylist(), sent["n"].to_pylist()))
    single = list(dict.fromkeys([END, *list(top)[:UNIT_WORDS - 1]]))
    others = counts.where(~F.col("word").isin([bytearray(w) for w in single]))
    by_ending = others.groupBy(F.expr("right(hex(word), 4)").alias("ending")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"))
    by_ending = {bytes.fromhex(r.ending): (r.n, r.v) for r in by_ending.orderBy(F.desc("n"), "ending").collect()}
    kept = list(by_ending)[:UNIT_ENDINGS]
    units = Units({w: i for i, w in enumerate(single)}, {e: len(single) + i for i, e in enumerate(kept)})
    rest = [sum(by_ending[e][k] for e in by_ending if e not in units.endings) for k in (0, 1)]
    sizes = np.array([*((top.get(w, 0), 0) for w in single), *(by_ending[e] for e in kept), rest], float)
    noise = (sizes[:, 0] + SMOOTHING) / (sizes[:, 0] + SMOOTHING).sum()

    model = Model.start(sizes[:, 0])
    for k in range(ROUNDS):
        model = train(training.where(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == k), model, units, noise)

    base = np.log10(total.n + SMOOTHING * (total.v + 1))
    # log10 of what a word's smoothed count is divided by within its unit; single words are all of theirs.
    within = np.log10(sizes[:, 0] + SMOOTHING * (sizes[:, 1] + 1))
    shared = docs.sparkSession.sparkContext.broadcast((top, model, units, within))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, model, units, within = shared.value
        memo, n_single, after = _UnitMemo(units), len(units.words), model.log_probabilities()
        logs = {w: float(np.log10(n + SMOOTHING)) for w, n in top.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [tokens(t.as_py()) for t in part.column(2)]
                numbers = [np.fromiter(map(memo.__getitem__, x), np.int64, len(x)) for x in texts]
                flat = np.concatenate(numbers)
                starts = np.concatenate(([0], np.cumsum([len(x) for x in texts])[:-1]))
                before = np.concatenate([model.before(x) for x in numbers])
                neural = after[before[:, 0], before[:, 1], flat] / np.log(10)
                counted = np.fromiter((logs.get(w, np.nan) for x in texts for w in x), float, len(flat))
                lone = flat < n_single
                known = ~np.isnan(counted)
                share = np.where(lone, 0.0, np.where(known, counted, 0.0) - within[flat])
                sums = [np.add.reduceat(x.astype(float), starts) for x in (np.where(known, counted, 0.0), neural + share, known)]
                rare = [[w for w in x if w not in logs] for x in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(x) for x in texts], pa.int64()), *map(pa.array, sums),
                     pa.array(rare, pa.list_(pa.binary()))],
                    ["id", "held_out", "n_tokens", "base", "neural", "known", "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = materialize(rows.mapInArrow(
        run, f"id {kind}, held_out boolean, n_tokens bigint, base double, neural double, known double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()))
    # Words outside the sent counts: one row for each text and word, joined with the counts.
    log_count = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(log_count).alias("more"), F.count("n").alias("more_known")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known").cast("long") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"), (F.col("base") + more - F.col("n_tokens") * float(base)).alias("base_score"),
        (F.col("neural") + more).alias("score"))
