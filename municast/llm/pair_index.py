"""Byte-level BPE through an index of pair occurrences.

The distinct pieces of many texts lie end to end in one array.  An index maps
each mergeable pair to all its positions there.  The pairs that occur are
merged in ascending order of rank, each at all its positions at once, and the
lists of the pairs that this makes are updated.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from municast.llm.text import documents
from municast.llm.vocabulary import PIECES, Vocabulary, load, vocabulary_path

#: Characters of text whose pieces are merged together; a longer document is
#: a block by itself.
BLOCK = 12_000_000

NONE = np.int32(2**31 - 1)


class PairRanks:
    """Ranks of pairs of ids; :data:`NONE` for a pair that never merges."""

    def __init__(self, vocabulary: Vocabulary):
        keys = vocabulary.merges[:, 0] << 32 | vocabulary.merges[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], np.int64(2**62)), np.append(order, NONE).astype(np.int32)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)


def _apart(pos: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of positions whose pairs overlap (as in ``aaa``), every other one from
    the left of each run."""
    k = np.arange(len(pos))
    joined = np.append(False, pos[1:] == following[:-1])
    return pos[(k - np.maximum.accumulate(np.where(joined, 0, k))) % 2 == 0]


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary, ranks: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces end to end, and where each piece starts (with
    the total at the end)."""
    single = np.zeros(256, np.int32)
    for i, t in vocabulary.tokens.items():
        if len(t) == 1:
            single[t[0]] = i
    ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
    n = int(ends[-1]) if len(ends) else 0
    ids = np.append(single[np.frombuffer(b"".join(pieces), np.uint8)], 0)
    # The slot n is the neighbour of the first and last position of a piece.
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    after[ends - 1] = n
    before[np.append(0, ends[:-1])] = n
    after[n] = before[n] = n
    rank = np.full(n + 1, NONE)
    inner = np.flatnonzero(after[:n] < n)
    rank[inner] = ranks.of(ids[inner], ids[inner + 1])
    alive = np.ones(n, bool)

    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def enter(pos: np.ndarray) -> None:
        r = rank[pos]
        pos, r = pos[r < NONE], r[r < NONE]
        if not len(pos):
            return
        order = np.argsort(r, kind="stable")
        pos, r = pos[order], r[order]
        cuts = np.flatnonzero(r[1:] != r[:-1]) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(r)]):
            key = int(r[a])
            if key in index:
                index[key].append(pos[a:b])
            else:
                index[key] = [pos[a:b]]
                heappush(active, key)

    enter(inner)
    while active:
        r = heappop(active)
        lists = index.pop(r)
        pos = lists[0] if len(lists) == 1 else np.concatenate(lists)
        pos = np.unique(pos[rank[pos] == r])
        if not len(pos):
            continue
        if vocabulary.merges[r, 0] == vocabulary.merges[r, 1]:
            pos = _apart(pos, after[pos])
        gone = after[pos]
        ids[pos] = vocabulary.merged[r]
        alive[gone] = False
        rank[gone] = NONE
        after[pos] = after[gone]
        before[after[pos]] = pos
        before[n] = n
        left = before[pos]
        changed = np.concatenate([pos, left[left < n]])
        right = after[changed]
        rank[changed] = np.where(right < n, ranks.of(ids[changed], ids[right]), NONE)
        enter(changed)
    kept = np.append(0, np.cumsum(alive))
    return ids[:n][alive], kept[np.append(0, ends)]


def encode_block(texts: list[str], vocabulary: Vocabulary, ranks: PairRanks) -> Iterator[np.ndarray]:
    """The token ids of each text."""
    cut = regex.compile(PIECES)
    specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
    number: dict[str, int] = defaultdict(lambda: len(number))
    for s in vocabulary.special:
        number[s]
    used = []
    for text in texts:
        parts = specials.split(text) if specials else [text]
        words = [w for k, part in enumerate(parts) for w in ([part] if k % 2 else cut.findall(part))]
        used.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
    skip = len(vocabulary.special)
    flat, starts = merge_pieces([w.encode() for w in list(number)[skip:]], vocabulary, ranks)
    flat = np.concatenate([np.array(list(vocabulary.special.values()), np.int32), flat])
    starts = np.concatenate([np.arange(skip), starts + skip])
    for words in used:
        first, size = starts[words], starts[words + 1] - starts[words]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        yield flat[np.repeat(first - ends + size, size) + np.arange(total)]


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
    return b"".join(map(vocabulary.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK) -> Iterator[tuple[list, list[str]]]:
    """Identifiers and texts of a partition, in blocks of about ``size`` characters."""
    keys, texts, held = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = text or ""
            if texts and held + len(text) > size:
                yield keys, texts
                keys, texts, held = [], [], 0
            keys.append(key)
            texts.append(text)
            held += len(text)
    if texts:
        yield keys, texts


def token_digests(df: DataFrame, id_col: str, text_col: str, path: str) -> DataFrame:
    """Encode each text and decode it again.

    Returns one row per input row: ``id_col``, ``n_tokens``, ``ids_sha256``
    (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256``.  A null text counts as empty and has no tokens;
    repeated rows and null identifiers are rows like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load(path)
        ranks = PairRanks(vocabulary)
        for keys, texts in blocks(batches):
            rows = []
            for ids in encode_block(texts, vocabulary, ranks):
                back = decode(ids, vocabulary).encode()
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(back).hexdigest()))
            n, of_ids, of_text = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(n, pa.int64()), pa.array(of_ids), pa.array(of_text)],
                names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = f"{id_col} bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return df.select(id_col, text_col).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(documents(spark, sf_dir), "doc_id", "text", vocabulary_path())
