"""Phrases whose words come together more often than by chance.

Set-oriented mining over occurrence relations.  Relation *k* tells for every
position of the corpus which frequent phrase of *k* words starts there.  Joined
with itself at adjacent positions it gives the phrases of *k + 1* words; these
are counted, and only the frequent ones enter the next relation.

A relation is stored in blocks of neighbouring texts, each one sorted column of
phrases with a dictionary of its own, so the join needs no shuffle.  Counts are
shuffled as one row per block and phrase, however often the phrase occurs
there, and every block gets back just the frequent phrases that it holds.
Nothing that grows with the corpus is broadcast or gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from municast.llm.text import documents, stored
from municast.llm.word_hashes import BASE, mix, text_bytes, words_of

#: Words end at space and tab, pieces of text at these.
PIECE_ENDS = b".,;:!?\n\v\f\r"
IN_WORD = np.ones(256, bool)
IN_WORD[list(b" \t" + PIECE_ENDS)] = False
ENDS_PIECE = np.zeros(256, np.int32)
ENDS_PIECE[list(PIECE_ENDS)] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Texts read at once, which bounds the memory for their characters' places.
TEXTS = 200

#: `codes` has an int32 for each position: 0, or the place in `names` (from 1)
#: of the phrase that starts there.
RELATION = "block long, codes binary, names binary"
#: For each name its count, its spelling (one line each) and its language's
#: place in `langs`, which tells how many words each language has.
WORDS = RELATION + ", counts binary, spelled string, lang binary, langs array<struct<lang: string, words: long>>"
#: `found` describes the phrases that this block is the first to hold.
FOUND = {"id": pa.int64(), "n": pa.int64(), "left": pa.int64(), "right": pa.int64(), "word": pa.string(), "lang": pa.string()}
PHRASES = RELATION + ", found array<struct<id: long, n: long, left: long, right: long, word: string, lang: string>>"

WORDS_SCHEMA = pa.schema(
    [("block", pa.int64()), ("codes", pa.binary()), ("names", pa.binary()), ("counts", pa.binary()), ("spelled", pa.string()),
     ("lang", pa.binary()), ("langs", pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())])))]
)


def _relation(number: int, codes: np.ndarray, names: np.ndarray, **found) -> pa.Table:
    """One row of the :data:`PHRASES` schema."""
    # A worker serves many blocks, and would keep the memory of the largest.
    pa.default_memory_pool().release_unused()
    n = len(found["id"])
    columns = [pa.array(found[c], t) if c in found else pa.nulls(n, t) for c, t in FOUND.items()]
    rows = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.StructArray.from_arrays(columns, list(FOUND)))
    blobs = [pa.array([a.astype(t).tobytes()], pa.binary()) for a, t in ((codes, "<i4"), (names, "<i8"))]
    return pa.table([pa.array([number], pa.int64()), *blobs, rows], ["block", "codes", "names", "found"])


def _dictionary(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of ``ids``, where 0 stays 0 and frequent ones get small codes; the
    distinct ids by code, and their counts."""
    names, codes, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    order = order[names[order] != 0]
    code = np.zeros(len(names), np.int32)
    code[order] = np.arange(1, len(order) + 1)
    return code[codes], names[order], counts[order]


def _read(batch: pa.RecordBatch) -> tuple[pa.Table, np.ndarray]:
    """The distinct words of a batch of ``lang, salt, text``, and the word at each
    position, with a 0 ahead of every piece."""
    lang, salt, text = batch.columns
    words = words_of(text, IN_WORD)
    data, at = text_bytes(text)
    row = np.searchsorted(at[1:], words.starts, "right")
    ids = mix(words.hashes ^ salt.to_numpy().view(np.uint64)[row]).view(np.int64)
    ids[ids == 0] = 1
    piece = np.cumsum(ENDS_PIECE[data], dtype=np.int64)[words.starts]
    new = np.ones(len(ids), bool)
    new[1:] = (row[1:] != row[:-1]) | (piece[1:] != piece[:-1])
    line = np.zeros(len(ids) + int(new.sum()), np.int64)
    line[np.arange(len(ids)) + np.cumsum(new)] = ids

    distinct, first = np.unique(ids, return_index=True)
    size = (words.ends - words.starts)[first]
    ends = np.cumsum(size)
    places = np.arange(int(size.sum())) + np.repeat(words.starts[first] - (ends - size), size)
    spelled = pa.LargeStringArray.from_buffers(
        len(first), pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(LOWER[data[places]])
    )
    return pa.table({"id": distinct, "word": spelled, "lang": lang.take(pa.array(row[first])).cast(pa.string())}), line


def _word_blocks(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[pa.RecordBatch]:
    """The first relation, with the words of each block and their counts."""
    number = TaskContext.get().partitionId() << 32
    held: list[tuple[pa.Table, np.ndarray]] = []

    def full() -> pa.RecordBatch:
        codes, names, counts = _dictionary(np.concatenate([line for _, line in held]))
        known = pa.concat_tables([t for t, _ in held])
        ids, first = np.unique(known["id"].to_numpy(), return_index=True)
        known = known.take(pa.array(first[np.searchsorted(ids, names)]))
        lang = known["lang"].combine_chunks().dictionary_encode("encode")
        place = lang.indices.to_numpy().astype("<i4")
        total = np.bincount(place, counts, len(lang.dictionary)).astype(int).tolist()
        row = {
            "block": number, "codes": codes.astype("<i4").tobytes(), "names": names.astype("<i8").tobytes(),
            "counts": counts.astype("<i8").tobytes(), "spelled": "\n".join(known["word"].to_pylist()), "lang": place.tobytes(),
            "langs": [{"lang": a, "words": n} for a, n in zip(lang.dictionary.to_pylist(), total)],
        }
        return pa.RecordBatch.from_pylist([row], WORDS_SCHEMA)

    for batch in (b.slice(k, TEXTS) for b in batches for k in range(0, b.num_rows, TEXTS)):
        held.append(_read(batch))
        if sum(len(line) for _, line in held) >= block_words:
            yield full()
            held, number = [], number + 1
            pa.default_memory_pool().release_unused()
    if any(len(line) for _, line in held):
        yield full()


def _adjacent(codes: bytes, names: bytes) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join a block's relation with itself at adjacent positions.

    Returns its length, the positions where a longer phrase starts, and the
    phrase's identifier, left and right part there.
    """
    code, name = np.frombuffer(codes, "<i4"), np.frombuffer(names, "<i8")
    at = np.flatnonzero((code[:-1] != 0) & (code[1:] != 0))
    left, right = name[code[at] - 1], name[code[at + 1] - 1]
    ids = mix(left.view(np.uint64) * BASE + right.view(np.uint64)).view(np.int64)
    ids[ids == 0] = 1
    return len(code), at, ids, left, right


def _counts(number: int, ids: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    rows = pa.table({"block": np.full(len(ids), number), "id": ids, "n": counts.astype(np.int64)})
    yield from rows.to_batches(max_chunksize=100_000)


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's counts of words."""
    for batch in batches:
        for number, names, counts in zip(*(c.to_pylist() for c in batch.columns)):
            yield from _counts(number, np.frombuffer(names, "<i8"), np.frombuffer(counts, "<i8"))


def _longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's counts of phrases of one more word."""
    for batch in batches:
        for number, codes, names in zip(*(c.to_pylist() for c in batch.columns)):
            yield from _counts(number, *np.unique(_adjacent(codes, names)[2], return_counts=True))


def _own(frequent: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The phrases that a block is the first to hold, and their totals."""
    own = frequent.filter(pa.compute.is_valid(frequent["total"]))
    return own["id"].to_numpy(), own["total"].to_numpy()


def _only_frequent(relation: pa.Table, frequent: pa.Table) -> pa.Table:
    """Take words that are not frequent out of a block's relation."""
    row = relation.to_pylist()[0]
    code, name, lang = (np.frombuffer(row[c], t) for c, t in (("codes", "<i4"), ("names", "<i8"), ("lang", "<i4")))
    kept = np.isin(name, frequent["id"].to_numpy())
    new = np.append(0, np.where(kept, np.cumsum(kept), 0))
    ids, totals = _own(frequent)
    order = np.argsort(name)
    where = order[np.searchsorted(name, ids, sorter=order)].tolist()
    spelled, langs = row["spelled"].split("\n"), [x["lang"] for x in row["langs"]]
    words = {"word": [spelled[k] for k in where], "lang": [langs[lang[k]] for k in where]}
    return _relation(row["block"], new[code], name[kept], id=ids, n=totals, **words)


def _extend(relation: pa.Table, frequent: pa.Table) -> pa.Table:
    """A block's next relation, of its frequent phrases of one more word."""
    row = relation.to_pylist()[0]
    size, at, ids, left, right = _adjacent(row["codes"], row["names"])
    kept = np.isin(ids, frequent["id"].to_numpy())
    at, ids, left, right = at[kept], ids[kept], left[kept], right[kept]
    line = np.zeros(size, np.int64)
    line[at] = ids
    codes, names, _ = _dictionary(line)
    own, totals = _own(frequent)
    distinct, first = np.unique(ids, return_index=True)
    where = first[np.searchsorted(distinct, own)]
    return _relation(row["block"], codes, names, id=own, n=totals, left=left[where], right=right[where])


def _semi_join(relation: DataFrame, counts: DataFrame, least: int, blocks: int, step) -> DataFrame:
    """Let each block go on with those of its phrases that are frequent.

    ``counts`` has one row per block and phrase.  They are summed up in as many
    parts as there are ``blocks``, so a part is no larger than a block.  The
    first block to hold a frequent phrase gets its total, too.
    """
    counts = counts.repartition(max(1, blocks), "id")
    same = Window.partitionBy("id")
    sums = counts.select("block", "id", F.sum("n").over(same).alias("total"), F.min("block").over(same).alias("first"))
    total = F.when(F.col("first") == F.col("block"), F.col("total")).alias("total")
    frequent = sums.where(F.col("total") >= least).select("block", "id", total)

    def block(relation: pa.Table, frequent: pa.Table) -> pa.Table:
        return step(relation, frequent) if relation.num_rows and frequent.num_rows else pa.table([], pa.schema([]))

    return relation.groupBy("block").cogroup(frequent.groupBy("block")).applyInArrow(block, PHRASES)


def frequent_phrases(
    df: DataFrame, lang_col: str, text_col: str, least: int = 100, longest: int = 5, block_words: int = 1 << 20
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more
    in their language, and the number of words per language.

    The phrases have ``lang, id, phrase, last, size, n, left, right``: the words
    joined by spaces, the last one, their number, the occurrences, and the
    identifiers of the phrases without the last and without the first word.
    Identifiers are 64-bit hashes.  A block is full after ``block_words`` words.
    """
    texts = df.select(
        F.col(lang_col).cast("string").alias("lang"), F.xxhash64(F.col(lang_col).cast("string")).alias("salt"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    words = stored(texts.mapInArrow(lambda batches: _word_blocks(batches, block_words), WORDS), "collocations/words")
    totals = words.select(F.inline("langs")).groupBy("lang").agg(F.sum("words").alias("words"))
    totals = stored(totals, "collocations/totals")
    counts, blocks = "block long, id long, n long", words.count()
    single = words.select("block", "names", "counts").mapInArrow(_single, counts)
    relation = stored(_semi_join(words.drop("counts"), single, least, blocks, _only_frequent), "collocations/relation", replaces=words)
    word = F.col("word")
    level = relation.select(F.inline("found")).select("lang", "id", word.alias("phrase"), word.alias("last"), F.lit(1).alias("size"), "n", "left", "right")
    levels = [stored(level, "collocations/phrases")]
    for size in range(2, longest + 1):
        known = relation.select("block", "codes", "names")
        relation = stored(_semi_join(known, known.mapInArrow(_longer, counts), least, blocks, _extend), "collocations/relation", replaces=relation)
        start = levels[-1].select("lang", F.col("id").alias("left"), "phrase")
        end = levels[-1].select(F.col("id").alias("right"), "last")
        level = relation.select(F.inline("found")).drop("lang", "word").join(start, "left").join(end, "right")
        phrase = F.concat_ws(" ", "phrase", "last").alias("phrase")
        levels.append(stored(level.select("lang", "id", phrase, "last", F.lit(size).alias("size"), "n", "left", "right"), "collocations/phrases"))
    return reduce(DataFrame.unionByName, levels), totals


def collocations(df: DataFrame, lang_col: str, text_col: str, least: int = 100, longest: int = 5, best: int = 2000, **blocks: int) -> DataFrame:
    """The ``best`` phrases of each language by how much more often they occur
    than their parts would meet by chance.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line
    ends; phrases never cross pieces.  Cutting a phrase of ``a`` occurrences
    into two parts with ``l`` and ``r`` gives the score ``1000 * a * n / (l * r)``,
    rounded down, with ``n`` the words of the language; the cut with the lowest
    score counts, the first of equals.  A phrase goes if a longer one contains
    it each time.  Equal scores are ordered by occurrences, then by phrase.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  Repeated rows count each
    time, null texts have no words, a null language is one of its own, and an
    empty table gives an empty result.  Other columns are ignored.  ``blocks``:
    see :func:`frequent_phrases`.
    """
    phrases, totals = frequent_phrases(df, lang_col, text_col, least, longest, **blocks)
    parts = phrases.select(F.col("left").alias("id"), "n").union(phrases.select(F.col("right").alias("id"), "n"))
    whole = phrases.where("size > 1").join(parts.where("id IS NOT NULL"), ["id", "n"], "left_anti")

    words = F.split("phrase", " ")
    cuts = whole.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    join = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = cuts.withColumns({"first": join(F.lit(1), F.col("cut")), "rest": join(F.col("cut") + 1, F.col("size") - F.col("cut"))})
    count = lambda part, name: phrases.select(F.col("lang").alias(f"{part}_lang"), F.col("phrase").alias(part), F.col("n").alias(name))
    same = lambda part: F.col("lang").eqNullSafe(F.col(f"{part}_lang"))
    cuts = cuts.join(count("first", "l"), "first").where(same("first")).join(count("rest", "r"), "rest").where(same("rest"))
    cuts = cuts.join(totals.withColumnRenamed("lang", "total_lang"), same("total"))
    exact = lambda c: f"CAST({c} AS DECIMAL(19, 0))"
    score = F.expr(f"(CAST(1000 AS DECIMAL(4, 0)) * ({exact('n')} * {exact('words')})) DIV ({exact('l')} * {exact('r')})")
    lowest = cuts.withColumn("score", score).groupBy("lang", "id", "phrase", F.col("n").alias("a"), "words").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("c")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("c.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "c.l", "c.r", F.col("words").alias("n"), "c.score"
    )


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 2,000 collocations of each language of ``documents``; texts
    without a language count as ``und``."""
    docs = documents(spark, sf_dir)
    return collocations(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), "lang", "text")
