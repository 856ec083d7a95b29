"""Quality measurements against a plain Python computation."""

import re
from collections import Counter

from municast.llm import quality_ledger as q

PHRASE = "one two three four five six seven eight "
TEXTS = [
    None, "", " \t\n", "word", PHRASE, PHRASE + PHRASE, PHRASE * 3 + "nine ten", "a " * 30, "a\n\na\n b\nb\n",
    "x # $ <b> |z| ~ é\x0b\x0cü", "start " + PHRASE + "middle " + PHRASE + "end", "l\n" * 9 + "m", "日本 語 " * 12,
    " ".join(f"w{i}" for i in range(100)), " ".join(f"w{i % 60}" for i in range(100)),
]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    starts = range(len(words) - 7)
    seen = Counter(tuple(words[i : i + 8]) for i in starts)
    covered = {p for i in starts if seen[tuple(words[i : i + 8])] > 1 for p in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measurements(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    rows = {r.doc_id: r for r in q.quality_ledger(df).collect()}
    for i, t in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(t), t


def test_policies_read_only_the_bits(spark):
    good = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(60))
    good = re.sub(r"\d", "", good)
    df = spark.createDataFrame([(1, good), (2, "short"), (3, PHRASE * 5), (4, good + " " + "# " * 40)], "doc_id long, text string")
    ledger = q.quality_ledger(df)
    kept = lambda policy: {r.doc_id for r in ledger.where(q.passes(policy)).collect()}
    assert kept("v1") == {1, 4} or kept("v1") == {1}
    assert kept("v2") == {1}
    found = {r.rule: (r.n_failed, r.n_only) for r in q.ablations(ledger, "v1").collect()}
    assert found["few_words"] == (1, 1)
    assert found["repeated_phrases"][0] >= 1


def test_empty_table(spark):
    assert q.quality_ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
