"""Secrets in running text: fixed rules, and character Markov models.

Two first-order models give the probability of each character after the one
before it: one learnt from random strings such as keys, one from ordinary
identifiers and words.  A long token is a secret when the first explains it
better by a clear margin (a log-likelihood ratio).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from municast.llm.text import documents, let, stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Maximal runs of hexadecimal digits, and of access-key characters, so that
#: a minimal length in the pattern is the same as one checked afterwards.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: What the Markov models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
WIDTH = len(ALPHABET) + 1  # 0 stands for any other character

#: How much likelier a token must be as a random string (natural logarithm).
MARGIN = 8.0

#: Weight of a character's own frequency against the counts of its pairs.
BACKOFF = 5.0

SPAN = "struct<start:bigint,kind:int,end:bigint,value:string>"


def _spans(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches with their places in code points.

    The pieces between matches and the matches themselves give the places by
    adding up lengths.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = matches if value_group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))

    def place(found: Column, value: Column, gaps: Column) -> Column:
        start = lambda state, i: state["at"] + F.char_length(gaps[i])
        return F.aggregate(
            F.sequence(F.lit(0), F.size(found) - 1),
            F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
            lambda state, i: let(
                start(state, i),
                lambda s: F.struct(
                    (s + F.char_length(found[i])).cast("bigint").alias("at"),
                    F.concat(
                        state["spans"],
                        F.array(
                            F.struct(
                                s.cast("bigint").alias("start"),
                                F.lit(kind).alias("kind"),
                                (s + F.char_length(found[i])).cast("bigint").alias("end"),
                                value[i].alias("value"),
                            ).cast(SPAN)
                        ),
                    ).cast(f"array<{SPAN}>").alias("spans"),
                ),
            ),
            lambda state: state["spans"],
        )

    return let(
        matches,
        lambda found: F.when(F.size(found) == 0, F.array().cast(f"array<{SPAN}>")).otherwise(
            let(values, lambda value: let(F.split(text, pattern), lambda gaps: place(found, value, gaps)))
        ),
    )


def scan(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base`` (spans found by the rules) and ``tokens`` (long tokens for
    the models) to ``df``.  A null text has neither."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(_spans(text, ASSIGN, 0, 2), lambda s: F.char_length(s["value"]) >= 6)
    return df.withColumns(
        {
            "base": F.array_sort(F.concat(assigned, _spans(text, ACCESS, 1), _spans(text, HEX, 2))),
            "tokens": _spans(text, TOKEN, 3),
        }
    )


def _steps(token: Column) -> Column:
    """A token's transitions as numbers: previous character * WIDTH + character."""
    codes = F.transform(F.split(token, ""), lambda c: F.when(c == "", F.lit(0)).otherwise(F.instr(F.lit(ALPHABET), c)))
    return let(codes, lambda cs: F.transform(F.slice(cs, 2, F.greatest(F.size(cs) - 1, F.lit(0))), lambda c, i: cs[i] * WIDTH + c))


def train(samples: DataFrame) -> list[float]:
    """Fit both models on labelled samples (``token``, ``random`` boolean).

    Returns the log ratio of the two transition probabilities for each pair of
    characters.  Only the counts, at most two per pair of characters, reach
    the driver.  Pairs are smoothed towards the frequency of the character by
    itself; a class without samples is uniform.
    """
    counts = (
        samples.where(F.col("token").isNotNull() & F.col("random").isNotNull())
        .select("random", F.explode(_steps(F.col("token"))).alias("step"))
        .groupBy("random", "step")
        .count()
    )
    seen = {True: [0] * WIDTH**2, False: [0] * WIDTH**2}
    for r in counts.collect():
        seen[r["random"]][r["step"]] = r["count"]
    logs = {}
    for label, c in seen.items():
        total = sum(c) + WIDTH / 2
        single = [(sum(c[b::WIDTH]) + 0.5) / total for b in range(WIDTH)]
        before = [sum(c[a * WIDTH : (a + 1) * WIDTH]) for a in range(WIDTH)]
        logs[label] = [math.log((n + BACKOFF * single[i % WIDTH]) / (before[i // WIDTH] + BACKOFF)) for i, n in enumerate(c)]
    return [a - b for a, b in zip(logs[True], logs[False])]


def labelled_tokens(scanned: DataFrame) -> DataFrame:
    """Samples to learn from: what the rules caught is random, long tokens of
    small letters alone (the first may be a capital) are ordinary."""
    caught = scanned.select(F.explode("base.value").alias("token"), F.lit(True).alias("random"))
    words = scanned.select(F.explode("tokens.value").alias("token"), F.lit(False).alias("random"))
    return caught.unionByName(words.where(F.col("token").rlike("^[A-Za-z][a-z]+$")))


def find_secrets(scanned: DataFrame, model: list[float], margin: float = MARGIN) -> DataFrame:
    """Add ``spans`` to scanned rows: all rule spans, and the tokens that the
    models call random and no rule span overlaps, by start, then kind."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in model)), ",").cast("array<double>")
    random = let(
        table,
        lambda t: F.filter(
            F.col("tokens"),
            lambda s: ~F.exists(F.col("base"), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
            & (F.aggregate(_steps(s["value"]), F.lit(0.0), lambda total, k: total + t[k]) > margin),
        ),
    )
    return scanned.withColumn("spans", F.array_sort(F.concat("base", random)))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], F.array(gap, F.lit(mark)))).alias("out"),
        )

    rest = lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.char_length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by rule, and all spans."""
    scanned = stored(scan(documents(spark, sf_dir).select("doc_id", "text")).drop("text"), "secrets/scan")
    found = find_secrets(scanned, train(labelled_tokens(scanned)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
