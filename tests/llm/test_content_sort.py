"""Exact duplicates against a brute-force grouping."""

import hashlib

from municast.llm import content_sort
from municast.llm.text import ascii_lower
from pyspark.sql import functions as F

TEXTS = ["One text", "one TEXT", "one text ", "Éa", "éa", "ÉA", "", None, "x" * 5000, "x" * 5000 + "y", "a\nb", "A\nB"]


def expected(rows, keep):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(lower(t), []).append(i)
    return sorted(
        (i, keep(groups[lower(t)]), len(groups[lower(t)]), i == keep(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest())
        for i, t in rows
    )


def run(spark, rows, keep, **options):
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kept int")
    out = content_sort.sort_duplicates(df, ascii_lower(F.col("text")), "doc_id", keep, **options)
    return sorted(tuple(r) for r in out.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect())


def test_equal_texts_share_one_kept_row(spark):
    rows = list(enumerate(TEXTS * 2))
    assert run(spark, rows, "smallest") == expected(rows, min)
    assert run(spark, rows, "largest") == expected(rows, max)


def test_text_with_very_many_copies_is_one_group(spark):
    rows = [(i, "Copied" if i % 3 else f"own {i}") for i in range(3000)]
    assert run(spark, rows, "smallest") == expected(rows, min)
    assert run(spark, rows, "largest") == expected(rows, max)


def test_repeated_and_null_identifiers(spark):
    got = run(spark, [(1, "a"), (1, "a"), (2, "b")], "smallest")
    assert [r[:4] for r in got] == [(1, 1, 2, False), (1, 1, 2, True), (2, 2, 1, True)]
    df = spark.createDataFrame([(None, "a"), (5, "a"), (None, "c")], "doc_id long, text string")
    out = content_sort.sort_duplicates(df, F.col("text"), "doc_id", "largest").collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in out} == {(None, 5, False), (5, 5, True), (None, None, True)}


def test_empty_table(spark):
    assert run(spark, [], "smallest") == []
