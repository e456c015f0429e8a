"""The source audit against the same sums over plain dictionaries. All texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import pytest

from roomwise.llm import term_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
KINDS = "text string, lang string, source string, term string, n int"


def shares(counts, kept):
    total = sum(counts[t] for t in kept)
    return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}


def in_order(lang, source, part, values, top):
    ranked = sorted((-v, item.encode(), item) for item, v in values.items())[:top]
    return [(lang, source, part, item, -v, i) for i, (v, _, item) in enumerate(ranked, 1)]


def plain_audit(rows, top=200):
    times, documents, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in ([x or "" for x in r] for r in rows):
        own = Counter(t.translate(LOWER) for t in TERM.findall(text))
        times[lang, source] += own
        documents[lang].update(own.keys())
    for lang, source in times:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        groups = {s: shares(n, kept) for (x, s), n in times.items() if x == lang}
        whole = shares(sum((n for (x, _), n in times.items() if x == lang), Counter()), kept)
        p = groups.pop(source)
        pairs = {s: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for s, q in groups.items()}
        out += in_order(lang, source, "pair", pairs, None)
        used = [t for t in kept if times[lang, source][t] and p[t] > whole[t]]
        out += in_order(lang, source, "term", {t: (p[t] - whole[t]) ** 2 // whole[t] for t in used}, top)
    return sorted(out)


def rows():
    words = ["The", "cat", "über", "ÉTÉ", "Été", "don't", "a1b", "漢字", "x y", "\x1fz", "ΣΑΣ", "rare"]
    out = []
    for i in range(60):
        text = " ".join(words[(i * k) % (len(words) - 1)] for k in range(1, 2 + i % 9)) * (1 + i % 3)
        out.append((text, ("en", "de")[i % 2], f"s{i % 7 if i % 3 else 0}"))
    out += [("rare", "en", "s0"), ("42 !?", "en", "only digits"), ("one\ntwo", "fr", "alone"), ("word " * 5000, "en", "s1")]
    return out + [(None, None, None), ("", "de", None), ("cat cat", None, "s1"), out[0], out[0]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "clash", i) for i, r in enumerate(rows())], KINDS)


def test_equals_plain_sums(docs):
    found = [tuple(r) for r in term_divergence.audit_sources(docs).collect()]
    assert sorted(found) == plain_audit(rows())


def test_small_blocks_give_the_same(docs):
    """Sources and terms are split over many tasks."""
    terms = term_divergence.kept_terms(docs.fillna(""))
    groups = term_divergence.group_totals(docs.fillna(""), terms)
    found = {tuple(r) for r in term_divergence.compare_sources(terms, groups, 2, 3).collect()}
    assert found == {(r[0], r[1], r[3], r[4]) for r in plain_audit(rows()) if r[2] == "pair"}


def test_only_the_top_terms(docs):
    terms = term_divergence.kept_terms(docs.fillna(""))
    groups = term_divergence.group_totals(docs.fillna(""), terms)
    found = [(r[0], r[1], "term", *r[2:]) for r in term_divergence.telling_terms(terms, groups, top=2).collect()]
    assert sorted(found) == [r for r in plain_audit(rows(), top=2) if r[2] == "term"]


def test_counts_may_leave_a_task_early(docs):
    def sums(held_bytes):
        counted = term_divergence.count_terms(docs.fillna(""), held_bytes)
        return sorted(counted.groupBy("lang", "source", "term").agg({"n": "sum", "docs": "sum"}).collect())

    assert sums(0) == sums(1 << 30)


def test_empty_table(docs):
    assert term_divergence.audit_sources(docs.limit(0)).collect() == []
