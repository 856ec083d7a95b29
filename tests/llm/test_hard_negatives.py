"""Hard negatives against a comparison of all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from municast.llm import hard_negatives as H

SCHEMA = "id long, label int, vector array<float>, rank string"


def by_hand(rows):
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
            if None not in (i, label, v) and None not in v and all(map(math.isfinite, v))}
    out = []
    for a, (label, vector) in rows.items():
        if a % 10:
            continue
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == label][:5]:
            fit = [i for i in order if rows[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, r, i, score[p], score[i]) for r, i in enumerate(fit[:10], 1)]
    return sorted(out)


def test_equals_a_comparison_of_all_rows(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 20))
    rows = [(i, int(draw.integers(4)), (centres[i % 6] + draw.normal(size=20) * 0.7).tolist(), "x") for i in range(400)]
    rows += [(1000 + i, i % 3, [0.5] * 20, "same") for i in range(60)]
    rows += [(2000, 1, [0.25] * 7, "short"), (2010, 2, [], "none"), (2020, None, [1.0], ""), (2030, 1, None, ""), (None, 1, [1.0], "")]
    rows += [(2040, 1, [1.0, None], ""), (2050, 1, [math.nan], ""), (2060, 1, [math.inf], ""), (2070, 9, [0.1] * 20, "lone")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = H.hard_negatives(df.union(df.limit(50)), "id", "label", "vector", F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == by_hand(rows)


def test_intervals_hold_the_scores_and_rule_most_pairs_out():
    draw = np.random.default_rng(2)
    blocks = []
    for _ in range(2):
        vectors = np.floor(draw.normal(size=(300, 100)) * 30)
        codes = H.encode(vectors)
        parts = [np.zeros(300, H.ROW), vectors.astype("<i4"), *codes]
        blocks.append(H.Block(*[p.tobytes() for p in parts], b""))
    low, high = H.interval(*blocks)
    exact = blocks[0].vectors @ blocks[1].vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    best = np.partition(low, -5, axis=1)[:, -5, None]
    assert (high >= best).mean() < 0.6


def test_empty_table(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), "id", "label", "vector", F.lit(True)).count() == 0
