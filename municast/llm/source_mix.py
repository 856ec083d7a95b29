"""Mix sources to target weights, in shards that are each a fair sample.

Every source is cut into blocks, and its target gives the exact number of
blocks that the mix takes from it.  A splitting tree deals these quotas to the
output shards: each node halves its shards and draws, from the multivariate
hypergeometric distribution, how many blocks of each source go left.  That is
what shuffling all blocks and cutting the pile would give, without shuffling
the whole mix.  A shard then draws its own range of each source's permuted
blocks, disjoint from all others, and only its own rows are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from municast.llm.text import documents, let, stored

WORD = r"[^\x20\x09-\x0D]+"
#: No source has this many blocks, so multiplying by this prime permutes them.
STRIDE = 2147483629
#: Blocks whose sizes one task adds up.
RUN = 4096
#: Rows in a block, at most about this many whatever their size.
BLOCK_ROWS = 4096


def source_targets(df: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per ``_key`` of ``df``, with its size, rows and target.

    Sources in the order of their keys take ``weights`` in turn and divide
    ``share`` times the size of them all.  No target passes ``most`` times its
    source's size; what one source can't take goes to the others by weight.
    """
    per = df.groupBy("_key").agg(F.sum("_size").alias("_total"), F.count("*").alias("_rows"))
    turn = (F.row_number().over(Window.orderBy("_key")) - 1) % len(weights)
    per = per.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    per = per.withColumn("_cap", F.col("_total") * float(most))

    # Sources that reach their cap come first in this order.  `_level` is what
    # a weight of 1 gets if all sources before are capped, and no others.
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), "_key")
    before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    per = per.withColumn("_level", (F.sum("_total").over(everyone) * float(share) - before) / rest)
    capped = F.col("_cap") <= F.col("_weight") * F.col("_level")
    level = F.max(F.when(~capped, F.col("_level"))).over(everyone)
    return per.select("_key", "_total", "_rows", F.when(capped, F.col("_cap")).otherwise(F.col("_weight") * level).alias("_target"))


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items are marked if ``marked`` of ``total`` are.

    ``chance``, uniform in [0, 1), picks the outcome.  Outcomes are weighed
    from the likeliest one outwards, as far as 12 standard deviations.
    """
    n, k, d = (c.cast("double") for c in (total, marked, drawn))
    low, high = F.greatest(F.lit(0.0), d + k - n), F.least(k, d)
    mode = F.greatest(low, F.least(high, F.floor((d + 1) * (k + 1) / (n + 2)).cast("double")))
    some = F.greatest(n - 1, F.lit(1.0))
    spread = F.sqrt(d / some * (k / some) * (n - k) * (n - d) / some)
    reach = F.greatest(F.lit(1.0), F.least(high - low, F.ceil(spread * 12) + 12.0)).cast("int")

    def further(a: Column, i: Column, mode: Column) -> list[Column]:
        """The weights of ``i`` more and ``i`` less than the mode, from the last ones."""
        x, y = mode + i - 1, mode - i + 1
        return [
            (a["up"] * (k - x) * (d - x) / ((x + 1) * (n - k - d + x + 1))).alias("up"),
            (a["down"] * y * (n - k - d + y) / ((k - y + 1) * (d - y + 1))).alias("down"),
        ]

    def weigh(s: Column) -> Column:
        one = F.lit(1.0)
        return F.aggregate(
            F.sequence(F.lit(1), s["reach"]),
            F.struct(one.alias("up"), one.alias("down"), one.alias("sum")),
            lambda a, i: let(
                F.struct(*further(a, i, s["mode"])),
                lambda w: F.struct(w["up"].alias("up"), w["down"].alias("down"), (a["sum"] + w["up"] + w["down"]).alias("sum")),
            ),
            lambda a: a["sum"],
        )

    def pick(s: Column) -> Column:
        one = F.lit(1.0)

        def step(a: Column, i: Column) -> Column:
            def with_weights(w: Column) -> Column:
                more, less = a["left"] - w["up"], a["left"] - w["up"] - w["down"]
                here = F.when(more < 0, s["mode"] + i).when(less < 0, s["mode"] - i)
                return F.struct(w["up"].alias("up"), w["down"].alias("down"), less.alias("left"), F.coalesce(a["pick"], here).alias("pick"))

            return let(F.struct(*further(a, i, s["mode"])), with_weights)

        left = chance * weigh(s) - 1
        start = F.struct(one.alias("up"), one.alias("down"), left.alias("left"), F.lit(None).cast("double").alias("pick"))
        at_mode = lambda a: F.when(a["left"] < 0, F.struct(a["up"], a["down"], a["left"], s["mode"].alias("pick"))).otherwise(a)
        return F.aggregate(
            F.sequence(F.lit(1), s["reach"]), let(start, at_mode), step, lambda a: F.coalesce(a["pick"], s["mode"]).cast("long")
        )

    return let(F.struct(mode.alias("mode"), reach.alias("reach")), pick)


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal every source's blocks to the shards: ``_key, _slot, _shard``.

    ``quotas`` has ``_key`` and ``_quota``, a number of blocks; slots count
    from 0 to it.  There is one row per source, as in a recipe, so a node of
    the tree holds them all.
    """
    cell = F.struct("_key", F.lit(0).cast("long").alias("off"), F.col("_quota").alias("n"))
    nodes = quotas.agg(F.sort_array(F.collect_list(cell)).alias("cells")).select(
        F.lit(0).cast("long").alias("lo"), F.lit(shards).cast("long").alias("hi"), "cells"
    )
    for _ in range(math.ceil(math.log2(max(1, shards)))):
        nodes = _halve(nodes, seed)
    cells = nodes.select(F.col("lo").alias("_shard"), F.explode("cells").alias("c")).where("c.n > 0")
    return cells.select("c._key", F.explode(F.expr("sequence(c.off, c.off + c.n - 1)")).alias("_slot"), "_shard")


def _halve(nodes: DataFrame, seed: int) -> DataFrame:
    """Replace each node by its halves; a single shard stays as it is."""
    middle = F.floor((F.col("lo") + F.col("hi")) / 2)
    blocks = F.aggregate("cells", F.lit(0).cast("long"), lambda a, c: a + c["n"])
    to_left = F.round(blocks * (middle - F.col("lo")) / (F.col("hi") - F.col("lo"))).cast("long")

    def draw(a: Column, c: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), F.col("lo"), F.col("hi"), c["_key"]), F.lit(1 << 53)) / float(1 << 53)
        return let(
            hypergeometric(a["all"], c["n"], a["left"], chance),
            lambda x: F.struct(
                (a["all"] - c["n"]).alias("all"), (a["left"] - x).alias("left"), F.concat(a["taken"], F.array(x)).alias("taken")
            ),
        )

    start = F.struct(blocks.alias("all"), to_left.alias("left"), F.array().cast("array<bigint>").alias("taken"))
    taken = F.when(F.col("hi") - F.col("lo") > 1, F.aggregate("cells", start, draw, lambda a: a["taken"]))
    part = lambda off, n: lambda c, x: F.struct(c["_key"], off(c, x).alias("off"), n(c, x).alias("n"))

    def halves(x: Column) -> Column:
        left = F.zip_with("cells", x, part(lambda c, x: c["off"], lambda c, x: x))
        right = F.zip_with("cells", x, part(lambda c, x: c["off"] + x, lambda c, x: c["n"] - x))
        node = lambda lo, hi, cells: F.struct(lo.alias("lo"), hi.alias("hi"), cells.alias("cells"))
        both = F.array(node(F.col("lo"), middle, left), node(middle, F.col("hi"), right))
        return F.when(x.isNull(), F.array(node(F.col("lo"), F.col("hi"), F.col("cells")))).otherwise(both)

    return nodes.select(F.explode(let(taken, halves)).alias("node")).select("node.*")


def plan_mix(
    df: DataFrame,
    id_col: str,
    source_col: str,
    size_col: str,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    block_size: int = 1 << 16,
    shard_blocks: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Decide which rows the mix takes, how often, and into which shards.

    Returns one row per row of ``df``: the row itself as ``row``, so that no
    name can clash, its ``size``, its source's ``source_size`` and ``target``,
    and ``copies``, an array of ``copy, shard, size``.  A source's copies add up
    to its target, rounded: the last row drawn is cut to fit, so its ``size``
    there is smaller than the row's.

    A null size counts as 0; rows of size 0 are never taken.  A null source is
    a source of its own and comes last.  Repeated rows, repeated and null
    identifiers are separate rows.  An empty table gives an empty plan.  The
    same rows and ``seed`` always give the same plan.

    ``weights``, ``share`` and ``most``: see :func:`source_targets`.  A block
    has about ``block_size`` of size, a shard about ``shard_blocks`` blocks.
    """
    # The marks sort a null source after all others.
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("~"))
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
        key.alias("_key"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("_size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), *[F.col(f"`{c}`") for c in df.columns if c != id_col]), F.lit(1 << 31)).alias("_order"),
    )
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_total") / block_size), F.ceil(F.col("_rows") / BLOCK_ROWS)).cast("long")
    sources = source_targets(rows, weights, share, most).withColumn("_blocks", blocks)
    sources = stored(sources.withColumn("_quota_size", F.round("_target").cast("long")), "source_mix/sources")

    # Rows are in a random order within their source; a block is a range of it.
    rows = rows.join(sources, "_key").withColumn("_block", F.shiftright(F.col("_order") * F.col("_blocks"), 31))
    sizes = _starts(rows.groupBy("_key", "_block").agg(F.sum("_size").alias("_size")))

    # Pass 0 takes a source's rows once, pass 1 the same rows again, and so on.
    passes = math.ceil(most)
    drawn = sizes.join(sources, "_key").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(max(0, passes - 1)))).alias("_pass")
    ).where(F.col("_pass") * F.col("_total") + F.col("_start") < F.col("_quota_size"))
    drawn = stored(drawn.select("_key", "_block", "_pass", (F.col("_pass") * F.col("_blocks") + F.col("_block")).alias("_number")), "source_mix/blocks")
    quotas = drawn.groupBy("_key").agg((F.max("_number") + 1).alias("_quota"))
    shards = max(1, math.ceil((quotas.agg(F.sum("_quota")).first()[0] or 0) / shard_blocks))
    slot = (F.col("_number") * STRIDE + seed) % F.col("_quota")
    placed = drawn.join(quotas, "_key").withColumn("_slot", slot).join(split_quotas(quotas, shards, seed), ["_key", "_slot"])
    placed = placed.groupBy("_key", "_block").agg(F.map_from_entries(F.collect_list(F.struct("_pass", "_shard"))).alias("_shards"))

    rows = rows.join(sizes.drop("_size").join(placed, ["_key", "_block"], "left"), ["_key", "_block"])
    within = Window.partitionBy("_key", "_block").orderBy("_order", "_size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_at", F.col("_start") + F.coalesce(F.sum("_size").over(within), F.lit(0)))
    taken = lambda p: F.least(F.col("_size"), F.greatest(F.lit(0), F.col("_quota_size") - p * F.col("_total") - F.col("_at")))
    copies = F.transform(
        F.sequence(F.lit(0), F.lit(max(0, passes - 1))),
        lambda p: F.struct(p.alias("copy"), F.element_at("_shards", p).alias("shard"), taken(p).alias("size")),
    )
    return rows.select(
        "row",
        F.col("_size").alias("size"),
        F.col("_total").alias("source_size"),
        F.col("_target").alias("target"),
        F.filter(copies, lambda c: c["size"] > 0).alias("copies"),
    )


def _starts(sizes: DataFrame) -> DataFrame:
    """Add ``_start``, the size of all blocks of the source before this one.

    Runs of blocks are added up first, so no task sees all blocks of a source.
    """
    sizes = sizes.withColumn("_run", F.floor(F.col("_block") / RUN))
    up_to = lambda by: by.rowsBetween(Window.unboundedPreceding, -1)
    runs = sizes.groupBy("_key", "_run").agg(F.sum("_size").alias("_run_size"))
    runs = runs.withColumn("_before", F.coalesce(F.sum("_run_size").over(up_to(Window.partitionBy("_key").orderBy("_run"))), F.lit(0)))
    inner = F.coalesce(F.sum("_size").over(up_to(Window.partitionBy("_key", "_run").orderBy("_block"))), F.lit(0))
    return sizes.withColumn("_inner", inner).join(runs, ["_key", "_run"]).select(
        "_key", "_block", "_size", (F.col("_before") + F.col("_inner")).alias("_start")
    )


def draw_mix(plan: DataFrame, text: str | None = None, seed: int = 0) -> DataFrame:
    """The mix itself: ``shard``, ``copy``, ``size`` and the ``row``, each shard in
    one partition and shuffled there.

    With ``text``, the name of a column of ``row`` whose size is its number of
    words, a column ``text`` holds it, cut where the plan cuts the row.
    """
    rows = plan.select("row", F.col("size").alias("_whole"), F.explode("copies").alias("c"))
    columns = [F.col("c.shard").alias("shard"), F.col("c.copy").alias("copy"), F.col("c.size").alias("size"), F.col("row")]
    if text:
        words = F.regexp_extract_all(F.col("row")[text], F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
        cut = F.array_join(F.slice(words, F.lit(1), F.col("c.size").cast("int")), "")
        columns.append(F.when(F.col("c.size") < F.col("_whole"), cut).otherwise(F.col("row")[text]).alias("text"))
    chance = F.xxhash64(F.lit(seed + 1), "copy", "row")
    return rows.select(*columns).repartition("shard").withColumn("_by", chance).sortWithinPartitions("shard", "_by").drop("_by")


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the sources of ``documents`` by 5 : 2 : 1 to 1.5 times their words.

    One row per document: how many of its words the mix takes, over all copies,
    and the shards that hold them.
    """
    docs = documents(spark, sf_dir)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    plan = plan_mix(stored(sized, "source_mix/sizes"), "doc_id", "source", "size")
    return plan.select(
        F.col("row.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda a, c: a + c["size"]).alias("taken"),
        F.transform("copies", lambda c: c["shard"]).alias("shards"),
    )
