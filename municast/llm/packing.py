"""Packing token ids into fixed-width training sequences.

Each partition keeps a bounded number of open windows.  A piece goes whole to
the window that it fills best; where it fits nowhere, its head fills up the
fullest window, which is emitted.  What is left open at the end of a partition
is merged, first there and then across partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from municast.llm.text import documents, stored
from municast.llm.vocabulary import encode, vocabulary_path

WIDTH = 1024
OPEN_WINDOWS = 32
#: Partitions whose last windows are merged by one task, one window each.
MERGED_PARTITIONS = 1024

SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
NAMES = [c.split()[0] for c in SCHEMA.split(", ")] + ["ids"]

#: A piece of a document: identifier, start, ids, tokens of the document.
Piece = tuple[int | None, int, np.ndarray, int]


class Window:
    def __init__(self, width: int):
        self.room, self.pieces = width, []

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece[2])

    def fill(self, piece: Piece) -> Piece | None:
        """Add as much of ``piece`` as fits; return the rest."""
        doc, start, ids, total = piece
        cut = self.room
        self.add((doc, start, ids[:cut], total))
        return (doc, start + cut, ids[cut:], total) if len(ids) > cut else None


def pack(pieces: Iterable[Piece], width: int, limit: int) -> Iterator[list[Piece]]:
    """Yield windows of pieces; all but the last are exactly full."""
    open_: list[Window] = []
    for piece in pieces:
        while piece is not None and len(piece[2]) >= width:
            whole = Window(width)
            piece = whole.fill(piece)
            yield whole.pieces
        while piece is not None:
            size = len(piece[2])
            best = min((w for w in open_ if w.room >= size), key=lambda w: w.room, default=None)
            if best is None and len(open_) < limit:
                open_.append(best := Window(width))
            if best is None:
                best = min(open_, key=lambda w: w.room)
            piece = best.fill(piece)
            if not best.room:
                open_.remove(best)
                yield best.pieces
    # Merge what is left: the emptiest windows fill up the fullest.
    open_.sort(key=lambda w: w.room)
    target = None
    while open_:
        if target is None:
            target = open_.pop(0)
            continue
        rest = open_[-1].pieces
        piece = target.fill(rest.pop())
        if piece is not None:
            rest.append(piece)
        if not rest:
            open_.pop()
        if not target.room:
            yield target.pieces
            target = None
    if target is not None:
        yield target.pieces


def _rows(window: list[Piece], sequence: int, keep_ids: bool) -> Iterator[tuple]:
    offset = 0
    for doc, start, ids, total in window:
        data = ids.astype("<u4").tobytes()
        yield doc, start, len(ids), zlib.crc32(data), total, sequence, offset, data if keep_ids else None
        offset += len(ids)


def pack_documents(df: DataFrame, id_col: str, text_col: str, path: str, width: int = WIDTH, end_id: int = 0) -> DataFrame:
    """Tokenise each text, end it with ``end_id`` and pack all ids.

    Returns one row per piece: the document, where the piece starts in it, its
    length and checksum, the document's tokens, and its sequence and place
    there.  A null text counts as empty and gives the end token alone.
    Repeated rows are packed each for itself.  An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc, text in zip(batch.column(0), batch.column(1)):
                    ids = np.append(encode(text.as_py() or "", path), end_id).astype("<u4")
                    yield doc.as_py(), 0, ids, len(ids)

        rows: list[tuple] = []
        for k, window in enumerate(pack(pieces(), width, OPEN_WINDOWS)):
            rows.extend(_rows(window, first + k, sum(len(p[2]) for p in window) < width))
            if len(rows) >= 10_000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    def merge(key: tuple, last: pd.DataFrame) -> pd.DataFrame:
        last = last.sort_values(["sequence_id", "offset"])
        doc = (None if pd.isna(d) else int(d) for d in last["doc_id"])
        pieces = zip(doc, last["start"], (np.frombuffer(x, "<u4") for x in last["ids"]), last["doc_tokens"])
        first = (1 << 62) + (int(key[0]) << 33)
        rows = [r[:-1] for k, w in enumerate(pack(pieces, width, OPEN_WINDOWS)) for r in _rows(w, first + k, False)]
        return pd.DataFrame(rows, columns=NAMES[:-1]).astype({"doc_id": "Int64"})

    packed = stored(df.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(run, SCHEMA + ", ids binary"), "packing/pieces")
    group = F.shiftright("sequence_id", 33).cast("bigint") / F.lit(MERGED_PARTITIONS)
    merged = packed.where(F.col("ids").isNotNull()).groupBy(F.floor(group)).applyInPandas(merge, SCHEMA)
    return packed.where(F.col("ids").isNull()).drop("ids").unionByName(merged)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 7 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=NAMES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most :data:`WIDTH` tokens."""
    return pack_documents(documents(spark, sf_dir), "doc_id", "text", vocabulary_path())
