"""Packed sequences hold every token exactly once, with little padding."""

import zlib
from collections import defaultdict

import numpy as np
from municast.llm import packing
from municast.llm.vocabulary import vocabulary_path
from tokenizers import Tokenizer


def check(rows, texts, width):
    library = Tokenizer.from_file(vocabulary_path())
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert docs.keys() == texts.keys()
    for doc, pieces in docs.items():
        ids = np.array([*library.encode(texts[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == at and p.length > 0 and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    part_full = 0
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= width
        part_full += at < width
    return part_full


def test_every_token_once(spark):
    texts = {i: "word and word " * (i * 7 % 90) + str(i) for i in range(300)} | {300: None, 301: "", 302: "long text " * 4000}
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, length int").repartition(7)
    assert check(packing.pack_documents(df, "doc_id", "text", vocabulary_path()).collect(), texts, 1024) <= 1
    assert check(packing.pack_documents(df, "doc_id", "text", vocabulary_path(), width=64).collect(), texts, 64) <= 1


def test_very_long_runs(spark):
    texts = {1: "a" + " " * 2_000_000 + "b", 2: "short", 3: "<|endoftext|>x" * 40_000, 4: "ab" * 600_000}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert check(packing.pack_documents(df, "doc_id", "text", vocabulary_path()).collect(), texts, 1024) <= 1


def test_null_and_repeated_identifiers(spark):
    df = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    rows = packing.pack_documents(df, "doc_id", "text", vocabulary_path()).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 3), (1, 3), (1, 3)]
    assert sorted(r.offset for r in rows) == [0, 3, 6]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(df, "doc_id", "text", vocabulary_path()).count() == 0
