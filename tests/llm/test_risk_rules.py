"""Certified cutoffs against exact fractions and plain word counts. All texts are made up for the tests."""

import math
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomwise.llm import risk_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
        len(lines),
    )


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab #|\n\r\t\x1c\x85 é漢🙂"), max_size=60))
def test_counts_equal_plain_counts(text):
    assert risk_rules.text_counts(text.encode()) == plain_counts(text)


def test_many_different_words(monkeypatch):
    """Word numbers beyond 2**21 take another way to tell windows apart."""
    words = [b"%d" % i for i in range(2**21 + 5)] + [b"7", b"8", b"9", b"10"]
    assert risk_rules.words_in_repeats(words) == 8


@pytest.mark.parametrize("n", [0, 1, 7, 60, 500])
@pytest.mark.parametrize("share", [0.01, 0.3, 0.5, 0.9])
def test_binomial_tail(n, share):
    p, total = Fraction(share), Fraction(0)
    for k in range(n + 1):
        total += math.comb(n, k) * p**k * (1 - p) ** (n - k)
        assert math.isclose(risk_rules.at_most(k, n, share), float(total), rel_tol=1e-9, abs_tol=1e-15)


def test_cutoffs_stop_at_the_first_uncertain_one():
    choose = risk_rules.choose_cutoff
    assert choose([0, 0, 0], [1, 5, 5], 1000, 0.01, 0.01) == 1
    assert choose([0, 50, 0], [1, 900, 900], 1000, 0.01, 0.01) == 0  # what comes after a failure is not tried
    assert choose([0, 0, 0], [1, 5, 5], 100, 0.01, 0.01) is None  # too few documents to be sure
    assert choose([2, 3, 4], [1, 2, 3], 9000, 0.01, 0.01) is None  # rejects more good documents than bad ones


GOOD = " ".join(f"word{i}" for i in range(60))
NOISE = " ".join(f"word{i} ###" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, NOISE if i % 10 == 0 else GOOD, "en") for i in range(1500)]
    rows += [(2000, NOISE, "xx"), (2001, None, None), (2002, "", "en"), (2003, "too short", "en"), (None, GOOD, "en")]
    rows += [rows[0], rows[1], (2004, "one two three " * 40, "en"), (2005, "x" * 50_000 + " " + GOOD, "en")]
    return spark.createDataFrame([(*r, 1.5, "clash") for r in rows], "doc_id bigint, text string, lang string, n_words double, kept string")


def test_noise_is_rejected_only_where_labels_prove_it(spark, docs):
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(1500)], "doc_id bigint, label int")
    counted = risk_rules.count_text(docs, docs.lang)
    found = risk_rules.judge(counted, risk_rules.fit_cutoffs(counted, labels)).collect()
    assert len(found) == docs.count()
    kept = {r.doc_id: r.kept for r in found}
    assert all(kept[i] == (i % 10 > 0) for i in range(1500))
    assert kept[2000]  # nothing is known about its language
    assert not any(kept[i] for i in (2001, 2002, 2003, 2004))
    assert kept[2005]
    assert kept[None]


def test_without_labels_only_base_rules_reject(spark, docs):
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    counted = risk_rules.count_text(docs, docs.lang)
    found = risk_rules.judge(counted, risk_rules.fit_cutoffs(counted, labels)).collect()
    assert all(r.kept != r.base_failed for r in found)
    nothing = counted.limit(0)
    assert risk_rules.judge(nothing, risk_rules.fit_cutoffs(nothing, labels)).collect() == []
