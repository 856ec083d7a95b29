"""Source mixing: exact targets, disjoint draws, fair shards."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from municast.llm.source_mix import draw_mix, hypergeometric, plan_mix, word_count

SCHEMA = "id long, source string, size long"


def filled(sizes: dict, weights, share: float, most: float) -> dict:
    """Share out by weight again and again until no target is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        open_ = [s for s in names if s not in capped]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        over = {s for s in open_ if weight[s] * level >= most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in capped else weight[s] * level for s in names}
        capped |= over


def test_targets_are_met_exactly(spark):
    rows = [(i, f"s{i % 7}" if i % 5 else None, (i * 37) % 50) for i in range(600)]
    rows += [(10_000 + i, "hot", 20) for i in range(900)] + [(None, "hot", None)] * 3 + [(1, "s1", 37)]
    df = spark.createDataFrame(rows, SCHEMA)
    plan = plan_mix(df, "id", "source", "size", block_size=300, shard_blocks=8).collect()
    assert Counter((r.row.id, r.row.source, r.row.size) for r in plan) == Counter(rows)
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size or 0
    want, taken = filled(sizes, (5, 2, 1), 1.5, 2), Counter()
    for r in plan:
        assert r.source_size == sizes[r.row.source]
        assert r.target == pytest.approx(want[r.row.source])
        assert all(0 < c.size <= r.size for c in r.copies) and len({c.copy for c in r.copies}) == len(r.copies) <= 2
        taken[r.row.source] += sum(c.size for c in r.copies)
    for source, target in want.items():
        assert abs(taken[source] - target) <= 0.5 + 1e-6


def test_shards_are_alike_and_the_plan_is_repeatable(spark):
    df = spark.range(4000).select("id", F.concat(F.lit("s"), F.col("id") % 2).alias("source"), F.lit(10).alias("size"))
    run = lambda: plan_mix(df, "id", "source", "size", (1, 1), 1.0, block_size=100, shard_blocks=100).collect()
    plan = run()
    per = Counter((c.shard, r.row.source) for r in plan for c in r.copies)
    shards = {s for s, _ in per}
    assert len(shards) == 4
    # 50 of 100 blocks with 10 rows each are expected; five deviations are 217.
    assert all(abs(n - 500) < 220 for n in per.values()) and len(set(per.values())) > 1
    assert sorted(map(str, plan)) == sorted(map(str, run()))


def test_draws_follow_the_hypergeometric_distribution(spark):
    draw = hypergeometric(F.lit(100), F.lit(30), F.lit(40), F.rand(7))
    r = spark.range(20000).select(draw.alias("x")).agg(F.avg("x"), F.var_samp("x"), F.min("x"), F.max("x")).first()
    assert r[0] == pytest.approx(12, abs=0.1) and r[1] == pytest.approx(40 * 0.3 * 0.7 * 60 / 99, rel=0.08)
    assert r[2] >= 0 and r[3] <= 30
    for total, marked, drawn, want in [(5, 5, 2, 2), (0, 0, 0, 0), (6, 0, 3, 0), (4, 1, 4, 1)]:
        got = spark.range(50).select(hypergeometric(F.lit(total), F.lit(marked), F.lit(drawn), F.rand(3)).alias("x")).distinct()
        assert [x.x for x in got.collect()] == [want]


def test_texts_are_whole_but_for_the_last_one(spark):
    texts = [(i, "a" if i % 3 else "b", " ".join(f"w{i}_{k}" for k in range(i % 9)) + "\n", "kept") for i in range(90)]
    df = spark.createDataFrame(texts + [(90, None, None, "kept")], "id long, source string, text string, shard string")
    sized = df.withColumn("size", word_count(F.col("text")))
    mix = draw_mix(plan_mix(sized, "id", "source", "size", share=1.3, block_size=20, shard_blocks=4), "text").collect()
    cut = [r for r in mix if r.text != r.row.text]
    assert len(cut) <= 2 and {r.row.shard for r in mix} == {"kept"}
    for r in mix:
        assert r.row.text.startswith(r.text) and len(re.findall(r"\S+", r.text)) == r.size


def test_empty_tables_give_an_empty_plan(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert plan_mix(df, "id", "source", "size").count() == 0
    nothing = spark.createDataFrame([(1, "a", 0), (2, None, None)], SCHEMA)
    assert [r.copies for r in plan_mix(nothing, "id", "source", "size").collect()] == [[], []]
