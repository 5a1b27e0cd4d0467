"""Filtering texts by quality rules, cheapest useful rule first.

A text goes when any rule rejects it, so the rules may run in any order, and a
rejected text needs no further rule. Each rule's cost and rejection rate are
estimated on a sample; rules then run in order of rejections per second, and
later rules are skipped for texts that an earlier one has rejected. The order
changes the time taken, never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.llm.exprs import BLANKS, let, words_of
from velostat.plans.io import write_and_read
from velostat.session import new_run_dir

Rule = Callable[[Column], Column]

SYMBOLS = "[#*$%&|<>]"


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text, first occurrence included."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted; the places of those with an equal neighbour, in text order.
        repeated = F.filter(
            windows,
            lambda x, i: (x["hash"] == F.get(windows, i - 1)["hash"]) | (x["hash"] == F.get(windows, i + 1)["hash"]),
        )
        places = F.sort_array(F.transform(F.filter(repeated, lambda x: x.isNotNull()), lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        step = lambda acc, at: F.struct(
            (at + 3).alias("end"), (acc["words"] + at + 3 - F.greatest(at, acc["end"])).alias("words")
        )
        return F.aggregate(places, start, step, lambda acc: acc["words"])

    def counted(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - 3)
        hashes = F.transform(at, lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))
        pairs = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return let(
            hashes,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(pairs(h), covered)),
        )

    return let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(counted(w))).cast("long")


def worded_lines(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{BLANKS}]"))


def duplicate_lines(text: Column) -> Column:
    """Lines that have a word and equal an earlier line."""
    return let(worded_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def symbols(text: Column) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")


def text_counts(text: Column) -> Column:
    """Counts of a text as a struct; all 0 for a NULL or empty text."""
    whole = F.coalesce(text, F.lit(""))
    return let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            symbols(whole).alias("n_symbols"),
            duplicate_lines(whole).alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )


# What a rule is given is the text, "" for a NULL; it is true for a text that must go.
RULES: dict[str, Rule] = {
    # More than one symbol for every ten words: tables, menus and code rather than prose.
    "symbols": lambda t: symbols(t) * 10 > F.size(words_of(t)),
    # More than half of the lines with a word equal an earlier line. A lower share would hit texts of three lines.
    "duplicate_lines": lambda t: let(worded_lines(t), lambda x: F.size(F.array_distinct(x)) * 2 < F.size(x)),
    # Words of 2 letters and less, or of more than 15, on average.
    "word_length": lambda t: let(
        words_of(t),
        lambda w: (F.length(F.array_join(w, "")) < F.size(w) * 2) | (F.length(F.array_join(w, "")) > F.size(w) * 15),
    ),
    # Fewer than half of the characters are letters.
    "letters": lambda t: F.length(F.regexp_replace(t, r"\P{L}+", "")) * 2 < F.length(F.regexp_replace(t, r"\s+", "")),
    # No word at all.
    "empty": lambda t: ~t.rlike(f"[^{BLANKS}]"),
}


def rule_order(df: DataFrame, text: str, rules: Mapping[str, Rule], sample_rows: int, seed: int) -> list[str]:
    """Names of the rules by rejections per second on a random sample of about sample_rows rows."""
    spark = df.sparkSession
    rows = df.count()
    if not rows:
        return list(rules)
    picked = df.select(F.coalesce(F.col(text), F.lit("")).alias("text")).sample(min(1.0, sample_rows / rows), seed)
    sample = write_and_read(spark, picked, new_run_dir(spark, "quality_sample"))
    gain = {}
    for name, rule in rules.items():
        rejected = sample.agg(F.count_if(rule(F.col("text"))))
        seconds = []
        for _ in range(2):  # the first run compiles code
            began = time.perf_counter()
            hits = rejected.first()[0]
            seconds.append(time.perf_counter() - began)
        gain[name] = hits / min(seconds)
    return sorted(rules, key=lambda name: -gain[name])


def judge_quality(
    df: DataFrame, text: str = "text", rules: Mapping[str, Rule] = RULES, sample_rows: int = 2000, seed: int = 7
) -> DataFrame:
    """df with kept: whether no rule rejects the text.

    A column of df called kept is replaced. A NULL text counts as empty, which
    RULES reject. An empty df stays empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    verdict = F.lit(True)
    for name in reversed(rule_order(df, text, rules, sample_rows, seed)):
        verdict = F.when(rules[name](whole), False).otherwise(verdict)
    return df.withColumn("kept", verdict)
