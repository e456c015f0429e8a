"""Finding and masking personal data, and the words that give it away.

E-mail and IP addresses, card and phone numbers are found by pattern and checked. They are
the protected entities. A word can reveal an entity without naming it, if the entity is hardly
ever far from it. The corpus tells how much: over all lines, the share of a word's lines that
have the entity in them or in the next line on either side gives the information about the
entity that the word leaves open. Words that leave little open are masked wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.common import let, read_table, running_sums, text_key
from roomwise.sources.snapshot import materialize

# What identifiers look like. Starting only where no longer match could have started, and
# never giving back what was matched, keeps the search linear in the text's length.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Every match of a pattern holds this, which is quicker to look for.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
TERM = r"[\p{L}\p{N}]{2,}"
# A word is masked if it gives away this share of an entity's information ...
DISCLOSED = 0.8
# ... and makes the entity likelier than this.
LIKELY = 0.5
# Up to so many revealing words are sent to all tasks (some 20 MB); more are joined by a shuffle.
BROADCAST_TERMS = 200_000

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def weighed(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))

    places = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), weighed)
    return F.aggregate(places, F.lit(0), lambda a, x: a + x) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return let(digits, lambda d: F.when(F.length(d).between(16, 19), luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def matches(text: Column, pattern: str, kind: Column | str) -> Column:
    """All matches of a pattern with their places, in code points, the end exclusive."""
    kind = F.lit(kind) if isinstance(kind, str) else kind

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        steps = F.zip_with(gaps, found, lambda g, m: F.length(g) + F.length(m))
        return F.zip_with(
            found,
            running_sums(steps),
            lambda m, end: F.struct(
                kind.alias("kind"), (end - F.length(m)).alias("start"), end.alias("end"), m.alias("value")
            ),
        )

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda f: F.when(F.size(f) > 0, placed(f)).otherwise(F.array().cast(SPANS)))


def identifiers(text: Column) -> Column:
    """Spans of all valid identifiers, by kind as in PATTERNS, then by place. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def found(kind: str) -> Column:
        spans = F.filter(matches(text, PATTERNS[kind], kind), lambda s: valid(kind, s["value"]))
        return F.when(F.contains(text, F.lit(HINTS[kind])), spans).otherwise(F.array().cast(SPANS))

    return F.concat(*map(found, PATTERNS))


def distinct_terms(line: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(line), F.lit(TERM), F.lit(0)))


def lines_near_entities(docs: DataFrame) -> DataFrame:
    """Different lines with an identifier in them or in the next line on either side: ``words``, each
    with whether it stands ``free`` of identifiers; ``entities``, in lower case; ``copies`` of the line.
    """
    lines = F.split("text", "\n")
    # Each line beside the one before and the one after it.
    beside = F.arrays_zip(
        lines.alias("line"),
        F.concat(F.array(F.lit("")), lines).alias("before"),
        F.slice(lines, 2, 2**31 - 1).alias("after"),
    )
    rows = docs.select(F.explode(beside).alias("at")).filter("at.line is not null")
    near = identifiers(F.concat_ws("\n", "at.before", "at.line", "at.after"))
    entities = F.array_sort(F.array_distinct(F.transform(near, lambda s: F.lower(s["value"]))))
    some = F.filter(F.array(entities), lambda e: F.size(e) > 0)
    rows = rows.select("at.line", F.explode(some).alias("entities"))
    rows = rows.groupBy("line", "entities").agg(F.count("*").alias("copies"))
    rest = F.col("line")
    for pattern in PATTERNS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    rows = rows.select(distinct_terms(F.col("line")).alias("terms"), distinct_terms(rest).alias("free"), "entities", "copies")

    def marked(terms: Column, free: bool) -> Column:
        return F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(free).alias("free")))

    words = F.concat(marked(F.col("free"), True), marked(F.array_except("terms", "free"), False))
    return rows.select(words.alias("words"), "entities", "copies")


def disclosing_words(docs: DataFrame, disclosed: float = DISCLOSED) -> DataFrame:
    """``term``: the words of the corpus, in lower case, that reveal an identifier.

    How likely the entity is near the word is estimated from all lines with the word, and reduced
    by one in n + 1 where the estimate rests on n different lines. So a word seen once beside an
    entity, or in copies of one line, isn't telling. An address is one of the lines of a name that
    it spells. Words that stand in identifiers only aren't looked for.
    """
    holders = docs.select("text").filter(F.size(identifiers(F.col("text"))) > 0)
    lines = materialize(lines_near_entities(holders), "lines")
    one_each = lines.select(F.explode("entities").alias("entity"), "words", "copies")
    entities = one_each.groupBy("entity").agg(F.sum("copies").alias("n_entity"))
    pairs = one_each.select("entity", F.inline("words"), "copies").groupBy("entity", "term")
    pairs = pairs.agg(F.sum("copies").alias("n_both"), F.count("*").alias("lines"), F.bool_or("free").alias("free"))
    # How many lines of the corpus hold each word. Words are counted before they are shuffled.
    every = docs.select(F.explode(F.split("text", "\n")).alias("line"))
    with_term = every.select(F.explode(distinct_terms(F.col("line"))).alias("term")).groupBy("term")
    with_term = with_term.agg(F.count("*").alias("n_term"))
    total = docs.agg(F.sum(F.size(F.split("text", "\n"))).cast("double")).scalar()
    likely = F.col("n_both") / F.col("n_term") * F.col("lines") / (F.col("lines") + 1)
    open_share = F.log(likely) / F.log(F.col("n_entity") / F.col("total"))
    # A word that never exceeds LIKELY is dropped before entities are looked up.
    found = pairs.filter("free").join(with_term, "term").filter(likely > LIKELY).join(entities, "entity")
    found = found.withColumn("total", total).filter(F.col("n_entity") < F.col("total"))
    return found.filter(open_share <= 1 - disclosed).select("term").distinct()


def revealing_terms(docs: DataFrame, disclosed: float = DISCLOSED) -> DataFrame:
    """doc_id, key and ``terms``: the spans of words that reveal an entity, in documents that have any."""
    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("key"))
    terms = disclosing_words(docs, disclosed)
    terms = materialize(terms, "terms")
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    # Only texts that hold such a word have their words placed.
    holders = rows.select("doc_id", "key", F.explode(distinct_terms(F.col("text"))).alias("term")).join(terms, "term")
    holders = materialize(holders.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key")).distinct(), "holders")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
    words = rows.join(holders, same, "left_semi")
    words = words.select("doc_id", "key", F.explode(matches(F.col("text"), TERM, "term")).alias("span"))
    found = words.join(terms, F.lower("span.value") == F.col("term")).groupBy("doc_id", "key")
    return found.agg(F.array_sort(F.collect_set("span")).alias("terms"))


def private_spans(docs: DataFrame, disclosed: float = DISCLOSED) -> DataFrame:
    """doc_id, key, ``spans`` of identifiers and ``terms``, the spans of revealing words.

    One row per different doc_id and text. Nulls count as empty texts; documents without
    personal data have empty spans.
    """
    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("key"))
    found = materialize(
        rows.select("doc_id", "key", identifiers(F.col("text")).alias("spans")).dropDuplicates(["doc_id", "key"]),
        "spans",
    )
    telling = revealing_terms(docs, disclosed).withColumnsRenamed({"doc_id": "_id", "key": "_key"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
    none = F.array().cast(SPANS)
    return found.join(telling, same, "left").select("doc_id", "key", "spans", F.coalesce("terms", none).alias("terms"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first, then longest."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], -s["end"], s["kind"], s["end"])))

    def put(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        label = F.when(s["start"] >= done["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(
            F.concat(done["out"], before, label).alias("out"), F.greatest(done["at"], s["end"]).alias("at")
        )

    return F.aggregate(
        order, start, put, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text)))
    )


def mask_private(docs: DataFrame, disclosed: float = DISCLOSED) -> DataFrame:
    """The documents with their own columns, personal data and revealing words masked in ``text``."""
    found = private_spans(docs, disclosed).filter((F.size("spans") > 0) | (F.size("terms") > 0))
    found = found.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), F.concat("spans", "terms").alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(masked(F.col("row.text"), F.col("spans")))
    return rows.join(found, same, "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Numbers and places of personal data in every document, and of the words that reveal it."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    found = private_spans(docs).withColumnsRenamed({"doc_id": "_id", "key": "_key"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row_key") == F.col("_key"))
    rows = docs.select("doc_id", text_key(F.col("text")).alias("row_key"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.join(found, same).select(
        "doc_id",
        *[number(k) for k in PATTERNS],
        F.sha2(listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("spans", "terms")).alias("spans"),
    )
