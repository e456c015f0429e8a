"""Quality rules whose cutoffs are certified to spare good documents.

Each rule rejects documents whose statistic goes beyond a cutoff. Cutoffs are tried on
labelled holdouts, from the most lenient to the strictest, in every stratum on its own. A
cutoff is certified while an exact binomial bound shows that it rejects few good documents;
the first that fails ends the trial, so trying many costs no confidence. The error
probability is shared among all rules and strata (Bonferroni), and the tolerated share of
good documents among the rules. So with probability CONFIDENCE, the rules together reject at
most FALSE_REJECTIONS of the good documents in each stratum. Of the certified cutoffs, the one
that rejects the most bad documents beyond good ones is used, if there is such a one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.common import read_table, training_labels
from roomwise.sources.snapshot import materialize

FALSE_REJECTIONS = 0.05
CONFIDENCE = 0.95
SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS = 50
# Beyond this share of words in repeated windows, in percent, a text fails whatever the cutoffs.
REPEATED_PERCENT = 50
# Bytes that begin no character of a word: blanks, and the later bytes of a UTF-8 character.
UNCOUNTED = b" \t\n\r\v\f" + bytes(range(0x80, 0xC0))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Statistic and cutoffs of each rule, from lenient to strict; larger values are rejected.
RULES = {
    "symbols": [2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02],
    "long_words": [12.0, 11.0, 10.0, 9.0, 8.0, 7.5, 7.0, 6.5],
    "short_words": [-2.0, -2.5, -3.0, -3.25, -3.5, -3.75, -4.0, -4.25],
    "repeated_lines": [0.5, 0.3, 0.2, 0.1, 0.05, 0.02],
}


def statistics() -> dict[str, Column]:
    """The rules' statistics over the columns of :func:`count_text`."""
    words = F.greatest("n_words", F.lit(1))
    length = F.col("word_chars") / words
    return {
        "symbols": F.col("n_symbols") / words,
        "long_words": length,
        "short_words": -length,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def words_in_repeats(words: list[bytes]) -> int:
    """How many words stand in windows of three words that the text has more than once."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    x = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = x[:-1] * len(numbers) + x[1:]
    if len(numbers) >= 2**21:  # three numbers would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + x[2:]
    _, kind, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[kind] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The numbers COUNTS of one UTF-8 text. Words end at ASCII blanks only."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, UNCOUNTED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        words_in_repeats(words),
        len(lines),
    )


def count_text(docs: DataFrame, stratum: Column) -> DataFrame:
    """doc_id, stratum, the numbers COUNTS and ``base_failed`` of every document.

    A null text has no words, a null stratum is the empty one. Repeated rows are counted each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(t.as_py()) for t in batch.column("text")], np.int64)
            counts = [pa.array(c) for c in rows.reshape(-1, len(COUNTS)).T]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("stratum"), *counts], ["doc_id", "stratum", *COUNTS]
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(stratum.cast("string"), F.lit("")).alias("stratum"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    counted = texts.mapInArrow(run, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))
    repeated = 100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")
    return counted.withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS) | repeated)


def at_most(k: int, n: int, share: float) -> float:
    """Probability of at most ``k`` hits in ``n`` trials that each hit with probability ``share``."""
    if k >= n:
        return 1.0
    if k > n * share:
        return 1.0 - at_most(n - k - 1, n, 1.0 - share)
    log = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    term = math.exp(log + k * math.log(share) + (n - k) * math.log1p(-share))
    total = 0.0
    while term > total * 1e-17 and k >= 0:  # terms shrink, the further from the mean
        total += term
        term *= k * (1 - share) / ((n - k + 1) * share)
        k -= 1
    return min(total, 1.0)


def choose_cutoff(good: list[int], bad: list[int], n_good: int, share: float, error: float) -> int | None:
    """Index of the cutoff to use, given how many good and bad documents each rejects, lenient first."""
    best, chosen = 0, None
    for i, (g, b) in enumerate(zip(good, bad, strict=True)):
        if at_most(g, n_good, share) > error:
            break
        if b - g > best:
            best, chosen = b - g, i
    return chosen


def fit_cutoffs(
    counted: DataFrame, labels: DataFrame, share: float = FALSE_REJECTIONS, confidence: float = CONFIDENCE
) -> DataFrame:
    """One row per stratum with labelled documents: stratum and a column per rule, its cutoff or null.

    ``labels`` has doc_id and ``label`` (1: good). All labelled documents that pass the base rules
    are used; rows that repeat count once. A stratum with too few of them certifies nothing.
    """

    def exceeded(value: Column, cutoffs: list[float]) -> Column:
        """How many cutoffs, of which each is stricter than the one before, reject the document."""
        return sum((value > c).cast("int") for c in cutoffs)

    # A cutoff rejects a document if it is among the strictest ones, as many as the document exceeds.
    rungs = [exceeded(value, RULES[name]).alias(name) for name, value in statistics().items()]
    tried = (
        counted.filter(~F.col("base_failed"))
        .join(labels.select("doc_id", "label"), "doc_id")
        .select("doc_id", "stratum", "label", *rungs)
        .distinct()
        .groupBy("stratum", "label", *RULES)
        .count()
    )
    tried = materialize(tried, "holdouts")
    error = (1 - confidence) / (len(RULES) * max(tried.select("stratum").distinct().count(), 1))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        good, bad = (rows[rows["label"] == x] for x in (1, 0))
        out = {"stratum": rows["stratum"].iloc[0]}
        for name, cutoffs in RULES.items():
            rejected = [
                [int(x["count"][x[name] >= len(cutoffs) - i].sum()) for i in range(len(cutoffs))] for x in (good, bad)
            ]
            i = choose_cutoff(*rejected, int(good["count"].sum()), share / len(RULES), error)
            out[name] = None if i is None else cutoffs[i]
        return pd.DataFrame([out])

    kinds = "stratum string, " + ", ".join(f"{name} double" for name in RULES)
    return tried.groupBy("stratum").applyInPandas(choose, kinds)


def judge(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``counted`` with ``kept``: neither the base rules nor a cutoff of its stratum rejects the document."""
    own = cutoffs.select(F.col("stratum"), F.struct(*RULES).alias("cutoffs"))
    fine = ~F.col("base_failed")
    for name, value in statistics().items():
        fine = fine & ~F.coalesce(value > F.col("cutoffs")[name], F.lit(False))
    return counted.join(own, "stratum", "left").withColumn("kept", fine).drop("cutoffs")


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Counts and verdict of every document; each language is a stratum."""
    docs = read_table(spark, source, "documents")
    counted = materialize(count_text(docs, F.col("lang")), "counts")
    labels = training_labels(read_table(spark, source, "labels"), "quality")
    cutoffs = materialize(fit_cutoffs(counted, labels), "cutoffs")
    return judge(counted, cutoffs).select("doc_id", *COUNTS, "base_failed", "kept")
