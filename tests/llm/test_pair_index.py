"""BPE ids against the tokenizers library, and the way back to the text."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from municast.llm import pair_index
from municast.llm.vocabulary import fast_encoding, load, vocabulary_path
from tokenizers import Tokenizer

PATH = vocabulary_path()
ODD = [
    "", " ", "aaaaaaa", "aaaa aaaa aaaaaaaaaaaaaaaaa", "Hello  world's  end\n\n\t x", "<|endoftext|>", "a<|endoftext|><|endoftext|> b <|endof",
    "日本語テキスト 🙂🙂🙂 é́", "0123456789" * 30, "=" * 70 + "  " * 40, "\x1c\x1d\x1e\x1f\x85  x", "word " * 2000,
]


def encode(texts):
    vocabulary = load(PATH)
    return [x.tolist() for x in pair_index.encode_block(texts, vocabulary, pair_index.PairRanks(vocabulary))]


def library(texts):
    return [e.ids for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]


def test_odd_texts():
    want = library(ODD)
    assert encode(ODD) == want
    assert [fast_encoding(PATH).encode(t, allowed_special="all") for t in ODD] == want


def test_every_character_in_context():
    texts = [f"a{c} {c}1{c}{c}!" for c in map(chr, range(0x3100)) ]
    draw = random.Random(2)
    texts += [f"a{chr(c)} {chr(c)}" for c in draw.sample([*range(0x3100, 0xD800), *range(0xE000, 0x20000)], 4000)]
    want = library(texts)
    got = encode(texts)
    assert [(t, g, w) for t, g, w in zip(texts, got, want) if g != w][:5] == []
    fast = [fast_encoding(PATH).encode(t, allowed_special="all") for t in texts]
    assert [(t, g, w) for t, g, w in zip(texts, fast, want) if g != w][:5] == []


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="abehilnorst' \n1é!<|>", max_size=60), max_size=20))
def test_random_texts(texts):
    got = encode(texts)
    assert got == library(texts)
    assert [pair_index.decode(np.array(i, np.int32), load(PATH)) for i in got] == texts


def test_digests_of_a_table(spark):
    df = spark.createDataFrame([(1, "Some text", 0), (2, None, 0), (None, "Some text", 0)], "doc_id long, text string, n_tokens int")
    out = {r.doc_id: r for r in pair_index.token_digests(df, "doc_id", "text", PATH).collect()}
    ids = np.array(library(["Some text"])[0], "<u4")
    assert out[1].n_tokens == len(ids) and out[1].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
    assert out[1].decoded_sha256 == hashlib.sha256(b"Some text").hexdigest() == out[None].decoded_sha256
    assert out[2].n_tokens == 0 and out[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert pair_index.token_digests(df.limit(0), "doc_id", "text", PATH).count() == 0
