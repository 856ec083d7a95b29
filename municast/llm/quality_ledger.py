"""Quality rules as a ledger of bits.

Each rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule; a policy is a named set of rules, applied to the
bits alone, so that policies can be revised and compared without reading any
text again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from municast.llm.text import WORD_GAP, documents, let

#: Words in a window when looking for repeated phrases.
PHRASE = 8

SYMBOLS = "#*$%&|<>"

#: Rules in the order of their bits.  A rule holds when the document is bad.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines AND n_dup_lines > 2",
    "many_symbols": "10 * n_symbols > n_words * 3",
    "long_words": "word_chars > 25 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "few_letters": "2 * n_letters < word_chars",
}

#: Versioned policies: the rules that reject a document.
POLICIES: dict[str, list[str]] = {
    "v1": ["few_words", "repeated_phrases"],
    "v2": list(RULES),
}


def _words(text: Column) -> Column:
    return F.filter(F.split(text, WORD_GAP), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """Words inside a window of :data:`PHRASE` words that occurs twice or more.

    Window hashes are sorted with their positions, so equal windows become
    neighbours; the covered words are then added up along the repeated starts.
    """
    hashes = F.transform(
        F.sequence(F.lit(1), F.size(words) - (PHRASE - 1)), lambda i: F.xxhash64(F.slice(words, i, PHRASE))
    )

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(
            ordered,
            lambda o: F.filter(
                F.transform(
                    o,
                    lambda e, j: F.when(
                        F.coalesce(F.get(o, j - 1)["h"] == e["h"], F.lit(False))
                        | F.coalesce(F.get(o, j + 1)["h"] == e["h"], F.lit(False)),
                        e["i"],
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )
        return let(
            F.sort_array(again),
            lambda starts: F.aggregate(
                F.transform(starts, lambda s, j: F.least(F.lit(PHRASE), F.coalesce(F.get(starts, j + 1) - s, F.lit(PHRASE)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    repeated = let(
        hashes,
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(covered(found)),
    )
    return F.when(F.size(words) > PHRASE, repeated).otherwise(F.lit(0).cast("long"))


def measure(text: Column) -> Column:
    """The measurements of one text as a struct; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        joined = F.array_join(words, "")
        return let(
            joined,
            lambda chars: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.char_length(chars).cast("long").alias("word_chars"),
                F.char_length(F.regexp_replace(chars, "[^" + SYMBOLS + "]+", F.lit(""))).cast("long").alias("n_symbols"),
                F.char_length(F.regexp_replace(chars, r"\P{L}+", F.lit(""))).cast("long").alias("n_letters"),
                _repeated_words(words).alias("n_repeat_words"),
            ),
        )

    counted = let(lines, lambda ls: F.struct(F.size(ls).cast("long").alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines")))
    return F.struct(let(_words(text), of_words).alias("w"), counted.alias("l"))


def quality_ledger(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measurements and ``failed_rules``, the bits of the failed rules.

    Every column of ``df`` is kept except those named like a measurement,
    which are replaced.  A null or empty text has no words and fails
    ``few_words``; repeated rows are judged alike, each for itself.
    """
    measured = df.withColumn("_m", measure(F.col(text_col)))
    names = {n: f"_m.w.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_letters", "n_repeat_words")}
    names |= {n: f"_m.l.{n}" for n in ("n_lines", "n_dup_lines")}
    measured = measured.withColumns({k: F.col(v) for k, v in names.items()}).drop("_m")
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def policy_mask(policy: str) -> int:
    """The bits that reject a document under ``policy``."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: ``n_failed`` documents fail it, and
    ``n_only`` fail it alone and would be kept without it.

    Counts rows per bit pattern first, of which there are at most
    ``2 ** len(RULES)``.
    """
    mask = policy_mask(policy)
    order = list(RULES)
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).alias("bit")) for r in POLICIES[policy]]))
    return (
        patterns.select("bits", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"),
        )
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality ledger of ``documents`` with the verdict of policy v2."""
    ledger = quality_ledger(documents(spark, sf_dir).select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("failed_rules").bitwiseAND(F.lit(policy_mask("v1"))) != 0).alias("base_failed"),
        passes("v2").alias("kept"),
        "failed_rules",
        "n_lines",
        "n_letters",
    )
