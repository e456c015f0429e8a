"""Column functions against plain Python versions on many random inputs."""

import random

from pyspark.sql import functions as F

from roomwise.functions import clean_id_list, half_up, name_key, parse_seconds
from sequential_admission import WS, key, parse_members, secs


def python_reason(text):
    if text is None:
        return "empty_list"
    toks = [t.strip(WS) for t in text.split(",")]
    toks = [t for t in toks if t]
    ids = ["".join(c for c in t if c.isdigit() and c.isascii()) for t in toks]
    if any(not 7 <= len(i) <= 8 for i in ids):
        return "invalid_member"
    if not ids:
        return "empty_list"
    return None


def random_lists(n, seed=7):
    # Made-up typed ID lists for the test, mixing valid, short, long and junk tokens.
    rnd = random.Random(seed)
    pieces = ["1234567", "12345678", "1.234.567-8", "123456", "123456789", " ", "\t", "", "abc",
              "9.876.543-2", "  7654321  ", "12 34567", "x1234567", "-", "."]
    out = []
    for _ in range(n):
        k = rnd.randint(0, 6)
        out.append(",".join(rnd.choice(pieces) for _ in range(k)))
    out += [None, ",", ",,", " , ", "1234567,", ",1234567"]
    return out


def test_clean_id_list_matches_python(spark):
    texts = random_lists(2000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    members, reason = clean_id_list(F.col("t"))
    got = {r["i"]: (r["m"], r["r"]) for r in df.select("i", members.alias("m"), reason.alias("r")).collect()}
    for i, t in enumerate(texts):
        want_members = parse_members(t) if t is not None else None
        assert got[i] == (want_members, python_reason(t)), t


def test_parse_seconds_matches_python(spark):
    texts = ["08:00:00", "8:0:0", "23:59:59", "24:30:00", "07:60:00", "10:00", "a:b:c", " 9:30:00 ", None, "99:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(parse_seconds("t")).collect()]
    assert got == [secs(t) if t is not None else None for t in texts]


def test_half_up_is_exact(spark):
    cases = [(1, 8), (2675, 100000), (1, 3), (2, 3), (5, 8), (0, 7), (7, 0)]
    df = spark.createDataFrame(cases, "n BIGINT, d BIGINT")
    got = [r[0] for r in df.select(half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [12.5, 2.68, 33.33, 66.67, 62.5, 0.0, None]


def test_name_key_ignores_case_accents_and_trailing_space(spark):
    names = ["Sala de Lectura 1", "sala de lectura 1  ", "SALA DE LECTURA 1\t", "Biblioteca Mayor", "Bibliotéca MAYOR "]
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = [r[0] for r in df.select(name_key("n")).collect()]
    assert got == [key(n) for n in names]
    assert len(set(got)) == 2


def test_running_sums_keep_rows_without_a_key(spark):
    from roomwise.operators.common import prefix_sums

    rows = [(i, None if i % 3 == 0 else "a") for i in range(12)]
    df = spark.createDataFrame(rows, "request_id bigint, k string")
    one = F.lit(1)
    found = prefix_sums(df, ["k"], {"n": one}, 4).collect()
    assert sorted((r.request_id, r.n) for r in found) == [
        (i, sum(k == own for _, k in rows[:i])) for i, own in rows
    ]
