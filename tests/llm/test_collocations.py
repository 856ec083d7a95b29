"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from municast.llm import collocations as C


def by_hand(rows, least, longest, best):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and f[p[i:j]] == a}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return out


def prose(seed: int, n: int):
    draw = random.Random(seed)
    vocabulary = ["New", "york", "city", "of", "the", "É", "ünï", "日本", "a", "b", "state"]
    for i in range(n):
        words = []
        for _ in range(draw.randrange(30)):
            words += ["the", "United", "states", "of", "america"] if draw.random() < 0.1 else [draw.choice(vocabulary)]
        text = "".join(w + draw.choice([" "] * 12 + ["\t", "  ", ", ", ".", "\r\n", " ! "]) for w in words)
        yield draw.choice(["en", "fr", None]), text


@pytest.mark.parametrize("block_words", [1 << 21, 200])
def test_equals_a_plain_count(spark, block_words):
    rows = [*prose(3, 2000), ("en", None), ("fr", ""), ("en", "x " * 3000), ("en", "one two"), ("en", "one two")]
    df = spark.createDataFrame([(a, b, 0) for a, b in rows], "lang string, text string, n int").repartition(5)
    got = C.collocations(df, "lang", "text", least=40, best=60, block_words=block_words)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    order = lambda r: (str(r[0]), r[1])
    assert sorted(map(tuple, got.collect()), key=order) == sorted(by_hand(rows, 40, 5, 60), key=order)


def test_nothing_frequent(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert C.collocations(empty, "lang", "text").count() == 0
    assert C.collocations(spark.createDataFrame([("en", "a b c")], "lang string, text string"), "lang", "text").count() == 0
