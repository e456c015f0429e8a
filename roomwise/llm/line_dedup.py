"""Removing passages that stand elsewhere in the corpus already.

Overlapping windows of three consecutive lines are hashed. Lines of more than 50 words are cut at
sentence ends first, so that passages inside them are seen too, and one or two pieces with more
than 50 words make a window as well. Of the occurrences of a window, the first (by doc_id, then
position) stays; the pieces that later ones cover are merged into ranges. Ranges of three lines or
of 25 words are removed. Every removed piece has an earlier copy, so each stays at least once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.common import let, read_table
from roomwise.sources.snapshot import materialize

WINDOW = 3
# Lines with more words than this are cut; pieces with more make a window, however few they are.
LONG = 50
# Shorter ranges stay unless they reach over WINDOW lines: "J. R. R." is no passage.
SHORT = 25
SENTENCE_END = r"(?<=[.!?])(?=\s+\S)|(?<=[。！？])(?=.)"


def cut_line(line: Column) -> Column:
    """A line as one piece, or the sentences of a long one."""
    return F.when(n_words(line) > LONG, F.split(line, SENTENCE_END)).otherwise(F.array(line))


def pieces(text: Column) -> Column:
    """The pieces of each line: number of the line, whether it opens the line, text with the blanks before it."""

    def cut(line: Column, n: Column) -> Column:
        return F.transform(
            cut_line(line), lambda s, i: F.struct(n.alias("line"), (i == 0).alias("opens"), s.alias("text"))
        )

    return F.flatten(F.transform(F.split(text, "\n"), cut))


def short_key(text: Column) -> Column:
    """Tells texts of one doc_id apart where ids repeat. It is stored with every window, so it is small."""
    return F.hash(F.coalesce(text, F.lit("")))


def own_text(piece: Column) -> Column:
    """A piece's text as it stands at the start of a line."""
    return F.when(piece["opens"], piece["text"]).otherwise(F.ltrim(piece["text"]))


def n_words(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1


def line_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, key, at, number of pieces and the 96-bit hash (a, b) of every window."""

    def mark(text: Column) -> Column:
        return F.struct(F.xxhash64(text).alias("hash"), n_words(text).alias("words"))

    def marks(line: Column) -> Column:
        return F.transform(cut_line(line), lambda s, i: mark(F.when(i == 0, s).otherwise(F.ltrim(s))))

    parts = docs.select(
        "doc_id",
        short_key(F.col("text")).alias("key"),
        F.flatten(F.transform(F.split("text", "\n"), marks)).alias("parts"),
    )
    # Each piece beside its followers, so that windows are hashed row by row.
    beside = F.arrays_zip(*[F.slice("parts", k + 1, 2**31 - 1) for k in range(window)])
    starts = parts.select("doc_id", "key", F.posexplode(beside).alias("at", "w"))
    part = [F.col("w")[str(k)] for k in range(window)]

    def hashed(n: int) -> Column:
        own = [p["hash"] for p in part[:n]]
        return F.struct(F.lit(n).alias("n"), F.xxhash64(*own).alias("a"), F.hash(*own).alias("b"))

    short = F.lit(None)
    for n in reversed(range(1, window)):
        words = sum((p["words"] for p in part[1:n]), part[0]["words"])
        short = F.when(words > LONG, hashed(n)).otherwise(short)
    whole = F.when(part[-1].isNotNull(), hashed(window))
    found = starts.select("doc_id", "key", "at", F.explode(F.array(whole, short)).alias("w"))
    return found.filter("w is not null").select("doc_id", "key", "at", "w.n", "w.a", "w.b")


def repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, key and ``removed``: ranges (first, last) of numbers of pieces from 0, in order, that later
    occurrences of repeated windows cover. Documents without such pieces have no row.

    What the joins look up is written before them, so that a passage that very many documents share
    is split over tasks.
    """
    windows = materialize(line_windows(docs, window), "windows")
    often = materialize(windows.groupBy("a").count().filter("count > 1").select("a"), "repeated")
    repeats = materialize(windows.join(often, "a"), "repeats")
    place = F.struct("doc_id", "key", "at")
    repeated = materialize(repeats.groupBy("a", "b").agg(F.min(place).alias("first")), "first")
    later = repeats.join(repeated, ["a", "b"]).filter(place != F.col("first"))
    covered = F.transform(F.collect_set(F.struct("at", "n")), lambda w: F.sequence(w["at"], w["at"] + w["n"] - 1))
    starts = later.groupBy("doc_id", "key").agg(F.array_sort(F.array_distinct(F.flatten(covered))).alias("at"))
    at, n = F.col("at"), F.size("at")

    def far(i: Column, j: Column) -> Column:
        """Whether covered pieces i and j leave others between them, or one of them does not exist."""
        return (i < 0) | (j >= n) | (F.get(at, j) > F.get(at, i) + 1)

    firsts = F.filter(at, lambda _, i: far(i - 1, i))
    lasts = F.filter(at, lambda _, i: far(i, i + 1))
    ranges = F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last")))
    return starts.select("doc_id", "key", ranges.alias("removed"))


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row`` (the document's columns, text without the repeated passages) and ``removed`` ranges of ``pieces``.

    Null texts stay as they are. Rows that repeat doc_id and text count as one document, so
    both keep or lose the same pieces; a null doc_id comes first. A text can become empty; its
    row stays.
    """
    found = repeated_lines(docs, window).select(
        F.col("doc_id").alias("_doc_id"), F.col("key").alias("_key"), "removed"
    )
    rows = docs.select(F.struct("*").alias("row"), short_key(F.col("text")).alias("key"))
    rows = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("key") == F.col("_key")), "left")
    kind = "array<struct<first:int,last:int>>"

    def passages(parts: Column) -> Column:
        """The ranges that are long enough."""

        def enough(r: Column) -> Column:
            lines = F.get(parts, r["last"])["line"] - F.get(parts, r["first"])["line"] + 1
            own = F.slice(parts, r["first"] + 1, r["last"] - r["first"] + 1)
            words = F.aggregate(own, F.lit(0), lambda n, p: n + n_words(own_text(p)))
            return (lines >= window) | (words >= SHORT)

        return F.filter("removed", enough)

    def rest(parts: Column, removed: Column) -> Column:
        """What stands before each removed range, and after the last."""
        kept = F.transform(
            F.sequence(F.lit(0), F.size(removed)),
            lambda i: F.struct(
                F.coalesce(F.get(removed, i - 1)["last"] + 1, F.lit(0)).alias("first"),
                F.coalesce(F.get(removed, i)["first"], F.lit(2**31 - 1)).alias("end"),
            ),
        )
        return F.flatten(F.transform(kept, lambda k: F.slice(parts, k["first"] + 1, k["end"] - k["first"])))

    def joined(kept: Column) -> Column:
        def placed(p: Column, i: Column) -> Column:
            same_line = F.get(kept, i - 1)["line"] == p["line"]
            return F.when(i == 0, own_text(p)).when(same_line, p["text"]).otherwise(F.concat(F.lit("\n"), own_text(p)))

        return F.array_join(F.transform(kept, placed), "")

    def changed(parts: Column) -> Column:
        return let(passages(parts), lambda r: F.struct(let(rest(parts, r), joined).alias("text"), r.alias("removed")))

    new = F.when(F.col("removed").isNotNull(), let(pieces(F.col("row.text")), changed))
    rows = rows.select("row", new.alias("new"))
    text = F.when(F.size("new.removed") > 0, F.col("new.text")).otherwise(F.col("row.text"))
    removed = F.coalesce("new.removed", F.array().cast(kind))
    return rows.select(F.col("row").withField("text", text).alias("row"), removed.alias("removed"))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its remaining text and the ranges of ``pieces`` that were removed."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("row.doc_id", "row.text", "removed")
