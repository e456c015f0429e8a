"""How far the sources of a corpus differ in the words they use.

Texts are split by one byte table, which lowers A-Z and turns every other ASCII character
but letters into a blank; the words of each document are then counted. Counts stay sparse:
only terms that occur are stored. Every group of documents (a language's source) and every
language gives each kept term a smoothed share in billionths, and groups are compared by
the squared difference of their shares, relative to the other's. All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomwise.llm.common import read_table
from roomwise.sources.snapshot import materialize

WHOLE = 1_000_000_000
FEWEST_DOCUMENTS = 3
TOP_TERMS = 200
# About how many bytes of counts a task holds before it hands them on, and what an entry takes besides its term.
HELD_BYTES, ENTRY_BYTES = 64 << 20, 200
# Sources that are compared at once, and terms for which they are.
SOURCE_BLOCK = 64
TERM_BLOCK = 10_000

LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
LOWER_OR_BLANK = bytes(b if b in LETTERS else ord(" ") for b in range(256)).lower()


def count_terms(docs: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """lang, source, term, its occurrences ``n`` and documents ``docs``, added up within each task only.

    Terms are runs of ASCII letters and of any characters beyond ASCII.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], dict[bytes, list[int]]] = {}
        size = 0

        def counts() -> pa.RecordBatch:
            rows = [(*group, term, *n) for group, terms in held.items() for term, n in terms.items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                ["lang", "source", "term", "n", "docs"],
            )

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
                terms = held.setdefault((lang.as_py(), source.as_py()), {})
                for term, n in Counter(text.as_py().translate(LOWER_OR_BLANK).split()).items():
                    known = terms.get(term)
                    if known:
                        known[0] += n
                        known[1] += 1
                    else:
                        terms[term] = [n, 1]
                        size += len(term) + ENTRY_BYTES
                if size > held_bytes:
                    yield counts()
                    held, size = {}, 0
        yield counts()

    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return found.withColumn("term", F.col("term").cast("string"))


def whole_part(a: Column, b: Column) -> Column:
    """``a`` divided by ``b``, rounded down; both are positive. Null if ``b`` is 0."""
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share, in billionths, of a term with ``n`` of ``total`` occurrences of ``terms`` terms."""
    return 1 + whole_part(F.lit(WHOLE).cast("decimal(10,0)") * (n + 1), total + terms)


def excess(p: Column, q: Column) -> Column:
    return whole_part((p - q) * (p - q), q)


def kept_terms(docs: DataFrame, fewest: int = FEWEST_DOCUMENTS) -> DataFrame:
    """lang, term, its occurrences ``n``, and ``sources``: (source, n) of each source that uses it.

    A language keeps the terms that at least ``fewest`` of its documents have.
    """
    return (
        count_terms(docs)
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(
            F.sum("n").alias("n"),
            F.sum("docs").alias("docs"),
            F.collect_list(F.struct("source", "n")).alias("sources"),
        )
        .filter(F.col("docs") >= fewest)
        .drop("docs")
    )


def group_totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """For each lang and source: its number in the language, occurrences ``total`` of kept terms,
    the language's ``lang_total`` and number of kept ``terms``, and ``rest``, the share of a term that it lacks."""
    own = terms.select("lang", F.explode("sources").alias("s"))
    own = own.groupBy("lang", "s.source").agg(F.sum("s.n").alias("total"))
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, "lang", "left")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = groups.fillna(0, ["total", "lang_total", "terms"]).withColumn("number", number)
    return groups.withColumn("rest", share(F.lit(0), F.col("total"), F.col("terms")))


def compared_block(rows: pd.DataFrame, source_block: int) -> pd.DataFrame:
    """Excess of each source's shares over each other's, summed over the terms of one block.

    Rows without a term name a source's share of all terms that it lacks. Sources of two blocks
    are compared across, those of a single block among themselves.
    """
    code, terms = pd.factorize(rows["term"])
    number, p = rows["number"].to_numpy(), rows["share"].to_numpy()
    default = code < 0
    order = np.argsort(number[default])
    sources, rest = number[default][order], p[default][order]
    shares = np.tile(rest, (len(terms), 1))
    shares[code[~default], np.searchsorted(sources, number[~default])] = p[~default]
    lang, i, j = rows[["lang", "i", "j"]].iloc[0]
    left, right = (np.flatnonzero(sources // source_block == x) for x in (i, j))
    found = []
    for a in left:
        others = right[right != a]
        squares = (shares[:, [a]] - shares[:, others]) ** 2
        found.append((np.full(len(others), a), others, (squares // shares[:, others]).sum(axis=0)))
        if i != j:
            found.append((others, np.full(len(others), a), (squares // shares[:, [a]]).sum(axis=0)))
    a, b, value = (np.concatenate(x) for x in zip(*found, strict=True))
    return pd.DataFrame({"lang": lang, "a": sources[a], "b": sources[b], "value": value, "terms": len(terms)})


def compare_sources(
    terms: DataFrame, groups: DataFrame, source_block: int = SOURCE_BLOCK, term_block: int = TERM_BLOCK
) -> DataFrame:
    """lang, source, item (each other source of the language) and value, the excess of the source's
    shares over the other's, summed over all kept terms.

    Terms are dealt in blocks, for each two blocks of sources, so that a task holds a bounded table
    of shares; each adds one row per pair of sources. The terms that neither of the two blocks uses
    all have the same excess.
    """
    last = F.max("number").over(Window.partitionBy("lang"))
    groups = groups.withColumn("blocks", F.floor(last / source_block).cast("int"))
    parts = F.floor(F.col("terms") / term_block).cast("int") + 1

    def paired(df: DataFrame) -> DataFrame:
        """Rows for each two blocks of sources that include the row's own."""
        own = F.floor(F.col("number") / source_block).cast("int")
        df = df.withColumn("other", F.explode(F.sequence(F.lit(0), "blocks")))
        i, j = F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j")
        return df.select("lang", i, j, "part", "term", "number", "share")

    used = (
        terms.select("lang", "term", F.explode("sources").alias("s"))
        .select("lang", "term", "s.source", "s.n")
        .join(groups, ["lang", "source"])
        .withColumn("share", share(F.col("n"), F.col("total"), F.col("terms")))
        .withColumn("part", F.pmod(F.hash("term"), parts))
    )
    lacking = groups.filter("terms > 0").select(
        "*",
        F.col("rest").alias("share"),
        F.lit(None).cast("string").alias("term"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
    )
    sums = (
        paired(used)
        .union(paired(lacking))
        .groupBy("lang", "i", "j", "part")
        .applyInPandas(lambda rows: compared_block(rows, source_block), "lang string, a int, b int, value long, terms long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"), F.sum("terms").alias("seen"))
    )
    one = groups.select("lang", "source", "terms", F.col("number").alias("a"), F.col("rest").alias("p"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"), F.col("rest").alias("q"))
    unseen = (F.col("terms") - F.coalesce("seen", F.lit(0))) * excess(F.col("p"), F.col("q"))
    value = F.coalesce("value", F.lit(0)) + F.coalesce(unseen, F.lit(0))
    pairs = one.join(other, "lang").filter("a != b").join(sums, ["lang", "a", "b"], "left")
    return pairs.select("lang", "source", "item", value.alias("value"))


def telling_terms(terms: DataFrame, groups: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, item, value and rank of the ``top`` terms that a source uses most beyond its language."""
    used = terms.select(
        "lang", F.col("term").alias("item"), F.col("n").alias("lang_n"), F.explode("sources").alias("s")
    )
    shares = used.select("lang", "item", "lang_n", "s.source", "s.n").join(groups, ["lang", "source"])
    p = share(F.col("n"), F.col("total"), F.col("terms"))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    more = shares.select("lang", "source", "item", p.alias("p"), q.alias("q")).filter("p > q")
    values = more.select("lang", "source", "item", excess(F.col("p"), F.col("q")).alias("value"))
    return ranked(values).filter(F.col("rank") <= top)


def ranked(values: DataFrame) -> DataFrame:
    """``values`` with each group's rank by falling value, then by item."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank: how a source differs from others and from its language.

    ``part`` is ``pair`` (item: another source of the language) or ``term`` (item: a term). Null
    texts, languages and sources count as empty. Every row is a document, repeated or not. An
    empty table gives no rows; a language with a single source has no pairs.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = materialize(kept_terms(docs), "terms")
    groups = materialize(group_totals(docs, terms), "groups")

    def part(name: str, values: DataFrame) -> DataFrame:
        return values.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")

    return part("pair", ranked(compare_sources(terms, groups))).union(part("term", telling_terms(terms, groups)))


def source_audit(spark: SparkSession, source: str) -> DataFrame:
    """How the sources of each language differ, by pairs of sources and by their most telling terms."""
    return audit_sources(read_table(spark, source, "documents"))
