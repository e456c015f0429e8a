"""The text operators against plain Python on small, odd tables. All texts are made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roomwise.llm import (
    bpe,
    common,
    exact_dedup,
    fingerprints,
    jaccard_join,
    line_dedup,
    packing,
    quality,
    sanitize,
    toxicity,
    url_filter,
)
from roomwise.operators import components

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
PASSAGE = "first line\nsecond line\nthird line\nfourth line"
TEXTS = [
    (1, LONG),
    (2, LONG.replace("w200 ", "other ")),
    (3, LONG.upper()),
    (4, PASSAGE + "\nown ending"),
    (5, "own start\n" + PASSAGE),
    (6, "same\nsame\nsame\nsame\nsame"),
    (7, None),
    (8, ""),
    (9, " \n\t"),
    (9, "a second text of one id"),
    (10, "mail bob.x@mail.example.org or 10.0.0.255, call +1 (555) 123-4567"),
    (10, "mail bob.x@mail.example.org or 10.0.0.255, call +1 (555) 123-4567"),
    (None, "no id 4111 1111 1111 1111 🙂 4111111111111112"),
    (11, "x" * 30_000 + " <|endoftext|> ΟΔΟΣ é"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", n, 0.5) for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, size int, score double")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def ordered(rows):
    return sorted(rows, key=repr)


def test_running_sums(spark):
    rows = [([*range(n)],) for n in (0, 1, 63, 64, 65, 300)]
    found = spark.createDataFrame(rows, "x array<int>").select("x", common.running_sums(F.col("x")).alias("s"))
    assert all(r.s == np.cumsum(r.x).tolist() for r in found.collect())


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(bpe.vocabulary_path())


def test_encoding_equals_the_library(docs, library):
    for row in bpe.encode_documents(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        if row.doc_id not in (9, 10):
            ids = library.encode(row.text or "", add_special_tokens=False).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == ids
            assert row.decoded == library.decode(ids, skip_special_tokens=False)


# The library splits some code points that no character has in its own way.
ASSIGNED = st.characters(exclude_categories=("Cn", "Co", "Cs"))


def test_encoding_of_any_text(library):
    own = bpe.codec(bpe.vocabulary_path())

    @settings(max_examples=300, deadline=None)
    @given(st.text(ASSIGNED, max_size=40))
    def same(text):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids

    same()


def test_word_before_a_mark_is_encoded_once(library):
    own, seen = bpe.Codec(bpe.vocabulary_path()), []
    encode_word = own._word
    own._word = lambda word: seen.append(word) or encode_word(word)
    text = "élanwalk élanwalk, élanwalk. walked! walked"
    assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert sorted(w for w in seen if w.isalpha()) == ["walked", "élanwalk"]


def test_packing_covers_every_id_once(docs, nothing, library):
    pieces = packing.pack(docs.filter("doc_id not in (9, 10)")).collect()
    texts = {i: t for i, t in TEXTS if i not in (None, 9, 10)}
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert all(p.length & (p.length - 1) == 0 and p.length <= 2048 and p.offset == 0 for p in own)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert packing.pack(nothing).count() == 0
    assert packing.piece_lengths(5000) == [2048, 2048, 512, 256, 128, 8]


@pytest.mark.parametrize("trie_bytes", [exact_dedup.TRIE_BYTES, 50])
def test_exact_duplicates(docs, trie_bytes):
    groups = {}
    for i, t in TEXTS:
        groups.setdefault((t or "").encode().lower(), []).append(i)
    want = []
    for i, t in TEXTS:
        own = groups[(t or "").encode().lower()]
        keep = max((x for x in own if x is not None), default=None)
        want.append((i, keep, len(own), i == keep, hashlib.sha256((t or "").encode().lower()).hexdigest()))
    assert ordered(map(tuple, exact_dedup.exact_duplicates(docs, trie_bytes).collect())) == ordered(want)


def test_repeated_passages_stay_once(docs, nothing):
    found = {r.row.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[4].row.text == PASSAGE + "\nown ending"
    assert found[5].row.text == "own start" and [tuple(x) for x in found[5].removed] == [(1, 4)]
    assert found[6].row.text == "same" and found[7].row.text is None and found[8].row.text == ""
    assert found[4].row.key == "clash"
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_repeated_passages_inside_lines(spark):
    told = " ".join(f"Sentence {i} tells of {i} old ships and their crews at sea." for i in range(6))
    long = " ".join(f"word{i}" for i in range(60)) + "."
    texts = [
        f"{told}\n{long}\nby J. R. R. Miller",
        f"A new start. {told} A new end.\nlast",
        f"Own words.  {long}",
        "a note by J. R. R. Miller",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.row.doc_id: r.row.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: "A new start. A new end.\nlast", 2: "Own words.", 3: texts[3]}


def test_similar_documents_against_all_pairs(docs, nothing):
    sets = [set(jaccard_join.shingles(t).tolist()) for _, t in TEXTS]

    def alike(a, b):
        return a == b or len(a & b) >= 0.8 * len(a | b)

    want = [(i, sum(alike(s, o) for o in sets) - 1) for (i, _), s in zip(TEXTS, sets, strict=True)]
    found = jaccard_join.similar_documents(docs).collect()
    assert ordered((r.doc_id, r.n_links) for r in found) == ordered(want)
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 6, 7, 9, 10, None, 11])
    assert jaccard_join.similar_documents(nothing).count() == 0


def test_large_families_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 2_000)
    texts = [" ".join([*WORDS[: 10 * i], f"n{i}", *WORDS[10 * i :]]) for i in range(30)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = jaccard_join.similar_documents(rows).collect()
    assert {(r.class_id, r.class_size, r.n_links) for r in found} == {(0, 30, 29)}


@pytest.mark.parametrize("bucket", [jaccard_join.BUCKET, 50])
def test_copies_in_a_bucket_of_unlike_documents(spark, monkeypatch, bucket):
    monkeypatch.setattr(jaccard_join, "BUCKET", bucket)
    draw = np.random.default_rng(1)
    stock = [" ".join(f"s{i}w{k}" for k in range(12)) for i in range(200)]
    rows = []
    for i in range(150):
        lines = [stock[k] for k in draw.choice(200, 60, replace=False)]
        for node, text in ((i, lines), (i + 1000, [*lines[:-2], "another ending"])):
            mark = jaccard_join.signature(jaccard_join.shingles("\n".join(text)))
            rows.append((node, mark.tobytes(), [7]))
    classes = spark.createDataFrame(rows, "node bigint, signature binary, bands array<bigint>")
    found = {r.node: r.component for r in jaccard_join.families(classes).collect()}
    assert all(found[i] == found[i + 1000] for i in range(150)) and len(set(found.values())) > 100


def test_bands_miss_no_more_than_the_tolerance():
    missed = (1 - jaccard_join.THRESHOLD**jaccard_join.ROWS) ** jaccard_join.BANDS
    assert missed <= jaccard_join.TOLERANCE and jaccard_join.FEWEST[-1][0] == jaccard_join.BANDS * jaccard_join.ROWS


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (5, 5)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(x) < 256 for x in match.split("."))
    if kind == "card":
        weighed = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and weighed % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def test_identifiers_and_masking(docs, nothing):
    for row in docs.select("text", sanitize.listed(sanitize.identifiers(F.col("text"))).alias("found")).collect():
        plain = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, (row.text or "")[:5000])
            if passes(kind, m[0])
        ]
        assert row.found == ",".join(plain)
    masked = sanitize.mask_private(docs)
    assert masked.columns == docs.columns and masked.count() == len(TEXTS)
    assert masked.filter("doc_id = 10").first().text == "mail [EMAIL] or [IP], call [PHONE]"
    assert sanitize.mask_private(nothing).count() == 0


def plain_disclosing_words(texts, disclosed=sanitize.DISCLOSED, likely=sanitize.LIKELY):
    """The words that reveal an address, counted line by line."""
    total, with_term, with_entity = 0, Counter(), Counter()
    both, different, free = Counter(), {}, set()
    for text in texts:
        lines = text.split("\n")
        total += len(lines)
        for i, line in enumerate(lines):
            near = {m[0].lower() for x in lines[max(0, i - 1) : i + 2] for m in re.finditer(PLAIN["email"], x)}
            with_term.update(set(re.findall(r"[^\W_]{2,}", line.lower())))
            with_entity.update(near)
            free.update(re.findall(r"[^\W_]{2,}", re.sub(PLAIN["email"], " ", line).lower()) if near else [])
            for term in set(re.findall(r"[^\W_]{2,}", line.lower())):
                for entity in near:
                    both[entity, term] += 1
                    different.setdefault((entity, term), set()).add((line, *sorted(near)))
    found = set()
    for (entity, term), n in both.items():
        seen = len(different[entity, term])
        p = n / with_term[term] * seen / (seen + 1)
        known = with_entity[entity] / total
        if term in free and p > likely and known < 1 and np.log(p) / np.log(known) <= 1 - disclosed:
            found.add(term)
    return found


def test_words_that_reveal_an_entity(spark):
    """Names above, beside and in an address are told from plain words. People and addresses are made up."""
    words = "rent food work time room book door lamp".split()
    texts = [f"ask Quixano about {w}, mail bob@example.org" for w in words[:4]]
    texts += [f"Ng Zoraida\nwrite to zoraida.ng@example.net\n{w} and {v}" for w, v in zip(words, words[1:])]
    texts += ["met Ludovica once\nludovica@example.com", "a rare gewgaw\nsolo@example.com"]
    texts += ["copied frippery\nmany@example.com"] * 5
    texts += [f"ask about and write to plain things {i} mail now once met\n{' '.join(words)}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.term for r in sanitize.disclosing_words(docs).collect()}
    assert found == plain_disclosing_words(texts)
    assert found == {"quixano", "ng", "zoraida", "ludovica"}
    masked = {r.doc_id: r.text for r in sanitize.mask_private(docs).collect()}
    assert masked[0] == "ask [TERM] about rent, mail [EMAIL]" and masked[30] == texts[30]
    assert masked[4] == "[TERM] [TERM]\nwrite to [EMAIL]\nrent and food"


def test_url_rules(spark):
    urls = {
        "https://A.Example.ORG/es/1?x#y": "block",
        "http://example.org/en/19": "block",
        "http://example.org/en/2": "allow",
        "http://x.com/de/": "block",
        "http://xcom/de/": "none",
        "http://example.org": "none",
        "no address": "none",
        None: "none",
    }
    pages = spark.createDataFrame([(i, u, u) for i, u in enumerate(urls)] * 2, "page_id bigint, url string, rule string")
    found = url_filter.judge_urls(pages, url_filter.rule_table(spark, url_filter.RULES), "none").collect()
    assert len(found) == 16 and all(r.verdict == urls[r.url] for r in found)


def test_fingerprints_of_edits(docs, nothing):
    rows = fingerprints.compare_with_edits(docs).collect()
    assert len(rows) == len(TEXTS)
    first = next(r for r in rows if r.doc_id == 2)
    edited = TEXTS[1][1][: len(TEXTS[1][1]) - len(TEXTS[1][1]) // 2] + LONG[: len(TEXTS[1][1]) // 2]
    assert first.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert first.near_next > 0.5 and fingerprints.compare_with_edits(nothing).count() == 0


def accuracy(spark, scores, labels, name, level):
    rows = scores.join(labels.select("doc_id", name), "doc_id").filter("held_out").collect()
    return sum((r.score >= level) == bool(r[name]) for r in rows) / len(rows)


def test_models_on_held_out_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = common.read_table(spark, source, "labels")
    assert accuracy(spark, quality.quality_scores(spark, source), labels, "quality", 0.3) > 0.97
    assert accuracy(spark, toxicity.toxicity_scores(spark, source), labels, "toxic", 0.5) > 0.97


def test_models_without_labels(spark, docs, nothing):
    none = spark.createDataFrame([], "doc_id bigint, label int")
    assert quality.score_quality(docs, quality.train(docs, none)).count() == len(TEXTS)
    assert toxicity.score_toxicity(docs, toxicity.train(nothing, none)).count() == len(TEXTS)


def test_held_out_follows_the_checksum(spark):
    rows = spark.range(50).select("id", common.held_out(F.col("id")).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)


def test_no_repeated_window_of_three_lines_stays(spark):
    """Every three lines that an earlier document has are gone, however long each line is."""
    long = " ".join(f"word{i}" for i in range(70))
    lines = ["a b c", long, "d", "e f. G h.", f"{long}. Then {long}", "i", "j", ""]
    texts = ["\n".join(lines[(i * k) % len(lines)] + str(i % 3) for k in range(1, 9)) for i in range(40)]
    texts += ["\n".join([long, "b", "c"]), "\n".join(["own", long, "b", "c"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.row.doc_id: r.row.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        own = text.split("\n")
        windows = [tuple(own[k : k + 3]) for k in range(len(own) - 2)]
        left = Counter(found[i].split("\n"))
        for k, w in enumerate(windows):
            if w in seen or w in windows[:k]:
                assert any(left[line] < own.count(line) for line in w), (i, w)
        seen.update(windows)
    assert found[41] == "own"
