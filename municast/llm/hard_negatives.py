"""Hard negatives: rows of another label that score close to a positive.

A vector is rotated and replaced by one-bit codes: the signs of its components,
then the signs of what these leave over, and so on.  Stored with each code is
its share of the vector, for the first one their alignment.  Counting the bits in which
two codes differ gives their product, and so an estimate of two vectors' score;
the lengths of what the codes leave over bound its error, by the Cauchy-Schwarz
inequality.  Only pairs whose interval can matter are scored, in integers.

Anchors are a stated set of rows.  They meet all rows in blocks, and a block
forwards its best few rows per anchor only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from municast.llm.text import documents, stored
from municast.sources.tables import read_table

#: One-bit codes per vector: they leave about 0.04 of its length over.
CODES = 6
#: Rows and anchors that one step compares with each other.
ROWS, ANCHORS = 4096, 512
#: A vector's squared length, so that 100 times a score fits 64 bits.
LONGEST = float(1 << 56)
#: What double arithmetic may add to an interval, relative to the lengths.
ROUNDING = 1e-9

ROW = np.dtype([("id", "<i8"), ("label", "<i8")])
BLOCK = "rows binary, vectors binary, codes binary, along binary, rest binary, bands binary"
SCORES = "anchor_id long, band long, id long, score long"


def encode(vectors: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the rotated ``vectors`` in 64-bit words, the alignment of each
    code, and the length of what they all leave over."""
    n, width = vectors.shape
    axes, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    left = vectors @ axes
    codes = np.zeros((n, CODES, -(-width // 64) * 8), np.uint8)
    along = np.zeros((n, CODES))
    for k in range(CODES if width else 0):
        signs = left >= 0
        codes[:, k, : -(-width // 8)] = np.packbits(signs, axis=1)
        # Later codes halve the largest component each, as digits would.
        along[:, k] = np.abs(left).max(axis=1) / 2 if k else np.abs(left).mean(axis=1)
        left = left - np.where(signs, 1.0, -1.0) * along[:, k, None]
    return codes.view("<u8"), along, np.linalg.norm(left, axis=1)


def _block(table: pa.Table, width: int) -> pa.RecordBatch:
    """Rows of ``id, label, vector[, bands]`` as one row of arrays."""
    n = table.num_rows
    rows = np.empty(n, ROW)
    rows["id"], rows["label"] = table["id"].to_numpy(), table["label"].to_numpy()
    column = table["vector"].combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    vectors = np.zeros((n, width))
    where = np.repeat(np.arange(n), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    vectors[where] = np.floor(256 * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    parts = [rows, vectors.astype("<i4"), *encode(vectors)]
    if "bands" in table.column_names:
        bands = table["bands"].to_pylist()
        most = max((len(b) for b in bands), default=0)
        # No score is this small, so an unused place lets no row in.
        parts.append(np.array([b + [-(1 << 56)] * (most - len(b)) for b in bands], "<i8"))
    else:
        parts.append(np.zeros(0, "<i8"))
    names = ["rows", "vectors", "codes", "along", "rest", "bands"]
    return pa.RecordBatch.from_pydict({k: pa.array([p.tobytes()], pa.binary()) for k, p in zip(names, parts)})


class Block:
    """The arrays of one row of the :data:`BLOCK` schema."""

    def __init__(self, rows: bytes, vectors: bytes, codes: bytes, along: bytes, rest: bytes, bands: bytes):
        self.rows = np.frombuffer(rows, ROW)
        n = len(self.rows)
        self.vectors = np.frombuffer(vectors, "<i4").reshape(n, -1).astype(np.int64)
        self.codes = np.frombuffer(codes, "<u8").reshape(n, CODES, -1)
        self.along = np.frombuffer(along, float).reshape(n, CODES)
        self.rest = np.frombuffer(rest, float)
        self.bands = np.frombuffer(bands, "<i8").reshape(n, -1) if bands else np.zeros((n, 0), np.int64)
        self.length = np.linalg.norm(self.vectors.astype(float), axis=1)


def interval(a: Block, b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the scores of all rows of ``a`` with all of ``b``."""
    width = a.vectors.shape[1]
    estimate = np.zeros((len(a.rows), len(b.rows)))
    for i in range(CODES):
        for j in range(CODES):
            differ = np.zeros(estimate.shape, np.int64)
            for w in range(a.codes.shape[2]):
                differ += np.bitwise_count(a.codes[:, i, None, w] ^ b.codes[None, :, j, w])
            estimate += (width - 2 * differ) * a.along[:, i, None] * b.along[None, :, j]
    error = a.length[:, None] * b.rest + a.rest[:, None] * (b.length + b.rest) + ROUNDING * (1 + a.length[:, None] * b.length)
    return estimate - error, estimate + error


def scores(a: Block, i: np.ndarray, b: Block, j: np.ndarray) -> np.ndarray:
    """Exact scores of rows ``i`` of ``a`` with rows ``j`` of ``b``."""
    out = np.empty(len(i), np.int64)
    for k in range(0, len(i), 1 << 15):
        s = slice(k, k + (1 << 15))
        out[s] = np.einsum("nd,nd->n", a.vectors[i[s]], b.vectors[j[s]])
    return out


def _certain(low: np.ndarray, k: int) -> np.ndarray:
    """For each line, a score that ``k`` of its rows surely reach."""
    if low.shape[1] < k:
        return np.full((len(low), 1), -np.inf)
    return np.partition(low, -k, axis=1)[:, -k, None]


def _first(anchor: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each anchor's ``k`` best rows, equal scores by identifier."""
    order = np.lexsort((ids, -score, anchor))
    new = np.append(True, np.diff(anchor[order]) != 0)[: len(order)]
    place = np.arange(len(order))
    return order[place - np.maximum.accumulate(np.where(new, place, 0)) < k]


def _positives(a: Block, b: Block, k: int) -> Iterator[tuple]:
    """Each anchor's ``k`` best other rows of its own label."""
    low, high = interval(a, b)
    fits = (a.rows["label"][:, None] == b.rows["label"]) & (a.rows["id"][:, None] != b.rows["id"])
    i, j = np.nonzero(fits & (high >= _certain(np.where(fits, low, -np.inf), k)))
    score = scores(a, i, b, j)
    best = _first(i, b.rows["id"][j], score, k)
    i, j = i[best], j[best]
    yield a.rows["id"][i], np.zeros(len(i), np.int64), b.rows["id"][j], score[best]


def _negatives(a: Block, b: Block, k: int, least: int, most: int) -> Iterator[tuple]:
    """For each positive score of an anchor, its band, the ``k`` best rows of
    another label within ``least`` to ``most`` percent of it."""
    low, high = interval(a, b)
    other = (a.rows["label"][:, None] != b.rows["label"]) & (a.rows["id"][:, None] != b.rows["id"])
    wanted = np.zeros(low.shape, bool)
    for band in a.bands.T:
        floor, top = band[:, None] * (least / 100), band[:, None] * (most / 100)
        slack = ROUNDING * np.abs(band[:, None])
        inside = other & (low >= floor + slack) & (high <= top - slack)
        reached = _certain(np.where(inside, low, -np.inf), k)
        wanted |= other & (high >= np.maximum(floor - slack, reached)) & (low <= top + slack)
    i, j = np.nonzero(wanted)
    score = scores(a, i, b, j)
    for band in a.bands.T:
        fits = np.flatnonzero((least * band[i] <= 100 * score) & (100 * score <= most * band[i]))
        best = fits[_first(i[fits], b.rows["id"][j[fits]], score[fits], k)]
        yield a.rows["id"][i[best]], band[i[best]], b.rows["id"][j[best]], score[best]


def _meet(blocks: DataFrame, anchors: DataFrame, rounds: int, width: int, compare: Callable) -> DataFrame:
    """Compare all blocks with the anchors, which go in ``rounds`` groups."""
    grouped = anchors.withColumn("round", F.pmod(F.xxhash64("id"), F.lit(rounds)).cast("int")).groupBy("round")
    encoded = grouped.applyInArrow(
        lambda key, t: pa.Table.from_batches([_block(t, width)]).append_column("round", pa.array([key[0].as_py()], pa.int32())), BLOCK + ", round int"
    )
    encoded = stored(encoded, "hard_negatives/anchors")
    names = encoded.columns[:-1]
    pairs = blocks.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
    pairs = pairs.join(encoded.withColumnsRenamed({c: f"a_{c}" for c in names}), "round").select(*[f"a_{c}" for c in names], *names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                both = [batch.column(c)[k].as_py() for c in range(12)]
                for found in compare(Block(*both[:6]), Block(*both[6:])):
                    yield pa.RecordBatch.from_pydict(dict(zip(["anchor_id", "band", "id", "score"], map(pa.array, found))))

    return pairs.mapInArrow(score, SCORES)


def hard_negatives(
    df: DataFrame, id_col: str, label_col: str, vector_col: str, anchors: Column,
    positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label,
    the best ``negatives`` rows of another label whose score is ``least`` to
    ``most`` percent of that positive's.

    Components ``x`` count as ``floor(256 * x)``, and a score is the product of
    two vectors.  Higher scores come first, equal ones by smaller identifier.
    ``anchors`` is a condition on ``id``.  Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Rows take no part if their identifier, label, vector or a component is null,
    if a component is not finite, or if the vector is so long that scores could
    pass 64 bits.  Of rows with the same identifier, the one with the smallest
    label and vector counts.  Shorter vectors are filled up with zeros.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    rows = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    # A missing component makes this null, NaN and infinity make it false.
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.pow(F.abs(x * 256) + 1, 2))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (squares < LONGEST))
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*"), "hard_negatives/rows")
    chosen = rows.where(anchors)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rounds = max(1, math.ceil(chosen.count() / ANCHORS))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ROWS:
                yield _block(pa.Table.from_batches(held), width)
                held = []
        if held:
            yield _block(pa.Table.from_batches(held), width)

    coded = stored(rows.mapInArrow(blocks, BLOCK), "hard_negatives/blocks")
    best = lambda by: Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    near = _meet(coded, chosen.withColumn("bands", F.array().cast("array<long>")), rounds, width, lambda a, b: _positives(a, b, positives))
    near = near.withColumn("place", F.row_number().over(best(["anchor_id"]))).where(F.col("place") <= positives)
    near = stored(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("band")), "hard_negatives/positives")

    bands = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("band")).alias("bands"))
    far = _meet(coded, chosen.join(bands, "id"), rounds, width, lambda a, b: _negatives(a, b, negatives, least, most))
    far = far.withColumn("rank", F.row_number().over(best(["anchor_id", "band"]))).where(F.col("rank") <= negatives)
    return near.join(far, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("band").alias("positive_score"), F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine ``embeddings`` for the anchors whose ``vec_id`` is divisible by 100.

    Labels are made less clean first: every seventh row gets the next one.
    """
    documents(spark, sf_dir)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, sf_dir, "embeddings").select("vec_id", label.alias("label"), "embedding")
    return hard_negatives(rows, "vec_id", "label", "embedding", F.col("id") % 100 == 0)
