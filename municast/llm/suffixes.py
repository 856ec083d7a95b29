"""Repeated byte strings, found by sorting suffixes.

Only some suffixes are sorted: in any ``length`` bytes, the one that starts at
the k-gram with the smallest hash.  Equal strings choose the same place, so
each repeat is seen through suffixes that start alike.  Sampled splitters deal
the suffixes into ranges by their leading bytes; each range is sorted by
leading bytes first and further keys where those tie.

A suffix stands for all strings that chose it, with the bytes these cover as
its context.  An equal context earlier on settles all of them at once.  Where
suffixes start alike and their contexts differ, the strings are compared one
by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from municast.llm.mentions import split_by_mention
from municast.llm.text import documents, stored
from municast.llm.word_hashes import mix, powers, text_bytes

LENGTH = 100
GRAM = 32
#: Bytes handled together, and suffixes held before equal ones are dropped.
CHUNK, HELD = 1 << 19, 1_000_000
RANGES = 1024
BYTES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

RUN = "doc bigint, start bigint, n bigint"


def _hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    up, down = powers(len(data))
    sums = np.append(np.uint64(0), np.cumsum(BYTES[data] * up))
    return mix((sums[starts + sizes] - sums[starts]) * down[starts])


def _choices(grams: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes, the place of the leftmost smallest."""
    value, place, span = grams, np.arange(len(grams), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        right = value[step:] < value[:-step]
        value = np.where(right, value[step:], value[:-step])
        place = np.where(right, place[step:], place[:-step])
        span += step
    return place


def _suffixes(data: np.ndarray, at: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Suffixes of the texts in a batch: leading bytes, hashes of the k-gram
    and of the context, text number, first string that chose it, and how many."""
    for low in range(0, len(data) - length + 1, CHUNK):
        part = data[low : low + CHUNK + length - 1]
        starts = np.arange(len(part) - length + 1)
        text = np.searchsorted(at, starts + low, "right") - 1
        valid = starts + low + length <= at[text + 1]
        if not valid.any():
            continue
        grams = _hashes(part, np.arange(len(part) - gram + 1), gram)
        place = _choices(grams, length - gram + 1)[valid]
        starts, text = starts[valid], text[valid]
        first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
        count = np.diff(np.append(first, len(starts)))
        place, begin = place[first], starts[first]
        lead = np.zeros(len(first), np.uint64)
        for k in range(8):
            lead = lead << np.uint64(8) | part[place + k]
        shape = ((place - begin).astype(np.uint64) << np.uint64(32)) + count.astype(np.uint64)
        context = mix(_hashes(part, begin, count + length - 1) + mix(shape))
        yield lead, grams[place], context, text[first], begin + low - at[text[first]], count


def _repeats(context: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by key, document and start, and which rows in it have an
    earlier one with the same key."""
    order = np.lexsort((start, doc, context))
    c, d, s = context[order], doc[order], start[order]
    new = np.append(True, c[1:] != c[:-1])
    head = np.maximum.accumulate(np.where(new, np.arange(len(c)), 0))
    return order, (d != d[head]) | (s != s[head])


def _map_suffixes(splitters: list[int], length: int, gram: int):
    cuts = np.array(splitters, np.uint64)

    def flush(held: list) -> Iterator[pa.RecordBatch]:
        lead, grams, context, doc, start, n = (np.concatenate(x) for x in zip(*held))
        order, again = _repeats(context, doc, start)
        known = np.zeros(len(order), bool)
        known[order] = again
        # Repeats of a suffix in the same task are settled: any range will do.
        part = np.where(known, doc % (len(cuts) + 1), np.searchsorted(cuts, lead, "right"))
        columns = {"part": part, "lead": lead.view(np.int64), "gram": grams.view(np.int64), "context": context.view(np.int64), "doc": doc, "start": start, "n": np.where(known, -n, n)}
        yield from pa.table({k: pa.array(v.astype(np.int64)) for k, v in columns.items()}).to_batches(max_chunksize=50_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, at = text_bytes(batch.column(1))
            for lead, grams, context, text, start, n in _suffixes(data, at, length, gram):
                held.append((lead, grams, context, ids[text], start, n))
                size += len(n)
                if size > HELD:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)

    return run


def _sort_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle equal contexts; keep those that only start alike as open."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    lead, gram, context, doc, start, n = (table.column(k).to_numpy() for k in ("lead", "gram", "context", "doc", "start", "n"))
    settled = np.flatnonzero(n < 0)
    rest = np.flatnonzero(n > 0)
    order, again = _repeats(context[rest], doc[rest], start[rest])
    order = rest[order]
    settled = np.concatenate([settled, order[again]])
    first = order[~again]
    first = first[np.lexsort((gram[first], lead[first]))]
    same = np.flatnonzero(gram[first][1:] == gram[first][:-1])
    open_ = first[np.union1d(same, same + 1)]
    rows = np.concatenate([settled, open_])
    out = {"doc": doc[rows], "start": start[rows], "n": np.abs(n[rows]), "gram": gram[rows], "open": np.arange(len(rows)) >= len(settled)}
    yield from pa.table(out).to_batches(max_chunksize=50_000)


def _contexts(length: int):
    """The bytes of open contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(*(batch.column(k).to_pylist() for k in range(3))):
                data = text.encode()
                rows += [(r["gram"], doc, r["start"], data[r["start"] : r["start"] + r["n"] + length - 1]) for r in runs]
            yield pa.table(dict(zip(("gram", "doc", "start", "bytes"), zip(*rows)))).combine_chunks().to_batches()[0]

    return run


def _compare(length: int):
    """Strings of open contexts that occur earlier, as runs of starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, starts = [], [], []
        for batch in batches:
            data, at = text_bytes(_as_text(batch.column(3)))
            doc, begin = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            step = 4096
            for k in range(0, len(doc), step):
                bounds = at[k : k + step + 1]
                part = data[bounds[0] : bounds[-1]]
                sizes = np.maximum(np.diff(bounds) - length + 1, 0)
                row = np.repeat(np.arange(len(sizes)), sizes)
                inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                keys.append(_hashes(part, bounds[row] - bounds[0] + inner, length))
                docs.append(doc[k : k + step][row])
                starts.append(begin[k : k + step][row] + inner)
        if not keys:
            return
        key, doc, start = map(np.concatenate, (keys, docs, starts))
        order, again = _repeats(key, doc, start)
        rows = order[again]
        if not len(rows):
            return
        rows = rows[np.lexsort((start[rows], doc[rows]))]
        doc, start = doc[rows], start[rows]
        first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)))
        last = np.append(first[1:], len(doc)) - 1
        yield from pa.table({"doc": doc[first], "start": start[first], "n": start[last] - start[first] + 1}).to_batches(max_chunksize=50_000)

    return run


def _as_text(column: pa.Array) -> pa.Array:
    """A binary column under the string type, with the same buffers."""
    kind = pa.large_string() if pa.types.is_large_binary(column.type) else pa.string()
    return pa.Array.from_buffers(kind, len(column), column.buffers(), column.null_count, column.offset)


def _cut(length: int):
    """Remove the bytes that the runs of a document cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(*(batch.column(k).to_pylist() for k in range(3))):
                data = np.frombuffer((text or "").encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                spans = np.array([(r["start"], r["start"] + r["n"] + length - 1) for r in runs or ()], np.int64).reshape(-1, 2)
                np.add.at(edge, np.minimum(spans[:, 0], len(data)), 1)
                np.add.at(edge, np.minimum(spans[:, 1], len(data)), -1)
                gone = np.cumsum(edge)[:-1] > 0
                kept = data[~gone].tobytes()
                n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((doc, len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string(), pa.binary()])],
                names=["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


def repeated_runs(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Strings of ``length`` bytes that occur earlier, as runs of ``n``
    consecutive starts in a document (``doc``, ``text``)."""
    # Splitters from a bounded sample; they only balance the ranges.
    sample = docs.select(F.substring(F.encode(F.substring("text", 200, 8), "UTF-8"), 1, 8).alias("b")).where("length(b) = 8")
    leads = sorted(int.from_bytes(r.b, "big") for r in sample.limit(20 * RANGES).collect())
    splitters = leads[:: max(1, len(leads) // RANGES)][1:]
    found = docs.mapInArrow(_map_suffixes(splitters, length, gram), "part bigint, lead bigint, gram bigint, context bigint, " + RUN)
    found = found.repartition("part").mapInArrow(_sort_range, RUN + ", gram bigint, open boolean")
    found = stored(found, "suffixes/runs")

    opened = found.where("open").groupBy("doc").agg(F.collect_list(F.struct("start", "n", "gram")).alias("runs"))
    opened = stored(opened, "suffixes/open")
    texts, _ = split_by_mention(docs, "doc", opened.select("doc"))
    contexts = texts.join(opened, "doc").select("doc", "text", "runs").mapInArrow(_contexts(length), "gram bigint, doc bigint, start bigint, bytes binary")
    compared = contexts.repartition("gram").mapInArrow(_compare(length), RUN)
    return found.where("NOT open").select("doc", "start", "n").unionByName(compared)


def remove_repeats(df: DataFrame, id_col: str, text_col: str, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also
    starts earlier, in a smaller document or further left in the same one.

    Returns one row per input row: ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept``, the
    remaining bytes, which can end inside a character.  A null text counts as
    empty.  Rows that share an identifier are versions of one document: what
    is removed from one is removed at the same places of all.  A row with a
    null identifier is neither changed nor compared.
    """
    docs = df.select(F.col(id_col).cast("bigint").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    runs = repeated_runs(docs.where("doc IS NOT NULL"), length).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    runs = stored(runs, "suffixes/repeats")
    touched, rest = split_by_mention(docs, "doc", runs.select("doc"))
    cut = touched.join(runs, "doc", "left").select("doc", "text", "runs")
    schema = "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    raw = F.col("text").cast("binary")
    zero = F.lit(0).cast("bigint")
    whole = rest.select("doc", F.octet_length("text").cast("bigint").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), F.sha2(raw, 256).alias("kept_sha256"), raw.alias("kept"))
    return cut.mapInArrow(_cut(length), schema).unionByName(whole).withColumnRenamed("doc", id_col)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated strings of 100 bytes leaves of each document."""
    return remove_repeats(documents(spark, sf_dir), "doc_id", "text").drop("kept")
