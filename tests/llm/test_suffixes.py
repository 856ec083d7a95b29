"""Removed bytes against a table of every string in the corpus."""

import hashlib
import random

from municast.llm import suffixes


def brute(rows, length):
    seen, out = {}, []
    texts = {i: (t or "").encode() for i, t in rows if i is not None}
    for i in sorted(texts):
        for s in range(len(texts[i]) - length + 1):
            seen.setdefault(texts[i][s : s + length], (i, s))
    for i, data in sorted(texts.items()):
        gone = set()
        for s in range(len(data) - length + 1):
            if seen[data[s : s + length]] < (i, s):
                gone.update(range(s, s + length))
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        out.append((i, len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()))
    return out


def run(spark, rows, length):
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, doc int").repartition(5)
    out = suffixes.remove_repeats(df, "doc_id", "text", length).drop("kept").collect()
    return sorted(tuple(r) for r in out)


def test_removed_bytes(spark):
    draw = random.Random(4)
    letters = lambda n: "".join(draw.choices("abcdeé \n", k=n))
    passages = [letters(draw.randint(90, 400)) for _ in range(6)]
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 450, "ab" * 300]
    for _ in range(60):
        parts = [draw.choice([letters(draw.randint(0, 300)), draw.choice(passages), draw.choice(passages)[10:-7]]) for _ in range(draw.randint(1, 5))]
        texts.append("".join(parts))
    texts += texts[20:30] + [t[:50] + "#" + t[51:] for t in texts[30:40]]
    draw.shuffle(texts)
    rows = [(i * 2, t) for i, t in enumerate(texts)]
    assert run(spark, rows, 100) == brute(rows, 100)


def test_repeated_and_null_identifiers(spark):
    text = "".join(random.Random(6).choices("abcdefgh", k=153))
    got = run(spark, [(1, text), (1, text), (2, text)], 100)
    assert [r[:4] for r in got] == [(1, 153, 0, 0), (1, 153, 0, 0), (2, 153, 153, 1)]
    df = spark.createDataFrame([(None, text), (4, text)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in suffixes.remove_repeats(df, "doc_id", "text").collect()} == {(None, 0), (4, 0)}


def test_empty_table(spark):
    assert run(spark, [], 100) == []
