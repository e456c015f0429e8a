"""Toxicity scores from a string-kernel support vector machine.

Two words are alike if they share many subsequences of letters, even with gaps between
them, so an insult with characters put in or left out still resembles itself. Landmark
words (the Nyström method) turn this kernel into features for a linear machine, which
learns from labelled texts what their telling words look like. Since the kernel is a
product of subsequence weights, the machine folds into one weight per subsequence.
A logistic curve over the machine's verdicts on a text's words gives the text's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.common import Memory, held_out, read_table, training_labels
from roomwise.sources.snapshot import materialize

# Labelled documents and different words that a fit uses at most; beyond, an even sample by hash.
TRAINING_ROWS = 20_000
TRAINING_WORDS = 6_000
LANDMARKS = 300
# Letters of a subsequence, the most letters it may span, and what each skipped letter costs.
LETTERS, SPAN, GAP = 4, 6, 0.5
# Margins from which a text's words are counted.
LEVELS = (0.0, 0.4, 0.8)
EDGES = "\"'.,;:!?()[]{}|*#$%&-_=+<>/\\~`^"


def words_of(text: str) -> list[str]:
    """Lower-cased words without punctuation around them; punctuation inside stays, as a gap."""
    return [w for w in (w.strip(EDGES) for w in text.lower().split()) if w]


def windows(word: str) -> list[str]:
    """What follows each letter as far as a subsequence can span, in a word with marked ends."""
    marked = f"^{word}$"
    return [marked[i : i + SPAN] for i in range(len(marked) - LETTERS + 1)]


def starting(window: str) -> dict[str, float]:
    """Weights of the subsequences that start with a window's first letter."""
    out: dict[str, float] = {}
    for places in combinations(range(1, len(window)), LETTERS - 1):
        part = window[0] + "".join([window[i] for i in places])
        out[part] = out.get(part, 0.0) + GAP ** (places[-1] + 1 - LETTERS)
    return out


def subsequences(word: str) -> dict[str, float]:
    """The kernel's features of a word, scaled by its length."""
    out: dict[str, float] = {}
    parts = windows(word)
    for window in parts:
        for k, v in starting(window).items():
            out[k] = out.get(k, 0.0) + v / math.sqrt(len(parts))
    return out


def least_squares_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a, c = x[inside], weight[inside]
        new = np.linalg.solve(np.eye(len(w)) / cost + a.T @ (a * c[:, None]), a.T @ (c * y[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression with a small ridge penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (p - y) + penalty * w
        w = w - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty * np.eye(len(w)), grad)
    return w


@dataclass(frozen=True)
class WordMachine:
    """The folded machine: a weight for each subsequence, and an offset."""

    weights: dict[str, float]
    offset: float

    def margins(self, remembered: int = 200_000) -> Memory:
        """Margins by word, above 0 for telling ones. Words are sums over their windows, which recur."""
        get = self.weights.get
        of_window = Memory(lambda x: sum(v * get(k, 0.0) for k, v in starting(x).items()), remembered)

        def margin(word: str) -> float:
            parts = windows(word)
            return sum([of_window[x] for x in parts]) / math.sqrt(len(parts) or 1) + self.offset

        return Memory(margin, remembered)


def features(text: str, margins: Memory) -> list[float]:
    """1, how many words reach each of LEVELS, how dense they are at the middle one, and the largest margin."""
    found = list(map(margins.__getitem__, words_of(text)))
    telling = [m for m in found if m > LEVELS[0]]
    counts = [sum(m > level for m in telling) for level in LEVELS]
    share = 200 * counts[1] / max(len(found), 1)
    return [1.0, *map(math.log1p, counts), math.log1p(share), min(max(found, default=-1.0), 2.0)]


def fit_words(words: list[tuple[str, int, int]], ones: int, zeros: int, landmarks: int = LANDMARKS) -> WordMachine:
    """Learn from words with the numbers of toxic and of other texts that hold them.

    A word is an example of a telling word if toxic texts hold it clearly more often than
    their share of texts explains.
    """
    base = ones / max(ones + zeros, 1)
    n = np.array([a + b for _, a, b in words], float)
    surplus = (np.array([a for _, a, _ in words], float) - n * base) / np.sqrt(n * base * (1 - base) + 1e-9)
    share = np.array([a for _, a, _ in words]) / n
    y = np.where((surplus > 5) & (share > 0.6), 1.0, -1.0)
    if len(set(y)) < 2:
        return WordMachine({}, -1.0)
    # Disguised spellings of telling words are examples too: one character put in between.
    disguised = [(w[:i] + c + w[i:], k) for k, (w, _, _) in enumerate(words) if y[k] > 0 for i, c in ((len(w) // 2, "-"), (len(w) // 3 + 1, "x"))]
    words = [*words, *((w, 0, 0) for w, _ in disguised)]
    source = [*range(len(y)), *(k for _, k in disguised)]
    n, surplus, y = n[source] * (np.arange(len(source)) < len(n)), surplus[source], y[source]
    # Half of the landmarks are telling words, half are common others.
    telling = np.argsort(np.where(y > 0, -surplus, np.inf), kind="stable")[: min(landmarks // 2, int((y > 0).sum()))]
    others = np.argsort(np.where(y < 0, -n, np.inf), kind="stable")[: min(landmarks - len(telling), int((y < 0).sum()))]
    chosen = [*telling, *others]
    maps = [subsequences(w) for w, _, _ in words]
    place = {k: i for i, k in enumerate(dict.fromkeys(k for i in chosen for k in maps[i]))}
    marks = np.zeros((len(place), len(chosen)))
    for j, i in enumerate(chosen):
        for k, v in maps[i].items():
            marks[place[k], j] = v
    kernel = np.zeros((len(words), len(chosen)))
    for i, row in enumerate(maps):
        if known := [(place[k], v) for k, v in row.items() if k in place]:
            rows, values = zip(*known, strict=True)
            kernel[i] = np.array(values) @ marks[list(rows)]
    values, axes = np.linalg.eigh(marks.T @ marks)
    good = values > 1e-6
    root = axes[:, good] / np.sqrt(values[good])
    x = np.column_stack([kernel @ root, np.ones(len(words))])
    weight = np.where(y > 0, surplus / 5, 1.0)
    w = least_squares_hinge(x, y, weight, cost=1.0)
    folded = marks @ (root @ w[:-1])
    return WordMachine({k: float(folded[i]) for k, i in place.items()}, float(w[-1]))


@dataclass(frozen=True)
class ToxicityModel:
    machine: WordMachine
    curve: tuple[float, ...]

    def score(self, text: str, margins: Memory) -> float:
        total = sum(a * b for a, b in zip(self.curve, features(text, margins), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, most_words: int = TRAINING_WORDS) -> ToxicityModel:
    """Learn ``label`` of (doc_id, label) from the texts of at most ``rows`` labelled documents.

    Without texts of both labels, all texts get the share of label 1.
    """
    sample = labels.dropna().orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text"))
    ones, total = texts.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if ones in (0, total):
        return ToxicityModel(WordMachine({}, -1.0), (20.0 if ones else -20.0, *[0.0] * (len(LEVELS) + 2)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(y, w) for y, t in zip(*(c.to_pylist() for c in batch.columns), strict=True) for w in set(words_of(t or ""))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([y for y, _ in found], pa.int32()), pa.array([w for _, w in found], pa.string())], ["label", "word"]
            )

    counts = texts.mapInArrow(listed, "label int, word string").groupBy("word")
    counts = counts.agg(F.sum("label").alias("ones"), F.count("*").alias("n")).filter("n >= 4")
    # The most one-sided words first, then any.
    telling = F.when(F.col("ones") > F.col("n") * 0.5, -F.col("ones")).otherwise(0)
    words = counts.orderBy(telling, F.xxhash64("word")).limit(most_words).collect()
    machine = fit_words([(r.word, r.ones, r.n - r.ones) for r in words], ones, total - ones)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margins = machine.margins()
        for batch in batches:
            found = [features(t or "", margins) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.float64()))], ["label", "x"])

    seen = texts.select(F.col("label").cast("int"), "text").mapInArrow(measured, "label int, x array<double>").collect()
    curve = logistic(np.array([r.x for r in seen]), np.array([r.label for r in seen], float))
    return ToxicityModel(machine, tuple(map(float, curve)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document's whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margins = model.machine.margins()
        for batch in batches:
            scores = [model.score(t or "", margins) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document; one labelled document in five is held out of the training."""
    docs = read_table(spark, source, "documents")
    model = train(docs, training_labels(read_table(spark, source, "labels"), "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
