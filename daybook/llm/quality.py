"""Quality rules kept as a ledger of failure bits.

Each text is measured once and every rule is evaluated once; the ledger keeps
the measurements and one bit per failed rule. A policy is a named version that
lists the rules it enforces, so a new policy, or the effect of dropping a rule,
is computed from the stored bits without reading the texts again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.staging import packed, restored, unpacked

MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_lines": "long",
            "n_dup_lines": "long", "n_repeat_words": "long", "n_alpha_words": "long"}

#: What makes a text fail each rule, in the order of their bits. New rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_or_long_words": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "few_letters": "2 * n_alpha_words < n_words",
}

#: The rules that each version of the policy enforces.
POLICIES = {
    "basic": ["few_words", "repeated_words"],
    "standard": list(RULES),
}

WHITE_SPACE = " \t\n\v\f\r"
#: Bytes of characters outside ASCII; they count as letters.
HIGH_BYTES = bytes(range(128, 256))


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES."""
    words = text.encode().split()
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    starts = np.flatnonzero(np.fromiter((found[w] > 1 for w in windows), bool, len(windows)))
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words),
            len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines),
            len(lines) - len(set(lines)),
            len(np.unique(np.concatenate([starts, starts + 1, starts + 2]))),
            sum(map(bytes.isalpha, (w.strip(b".,;:!?\"'()[]").translate(None, HIGH_BYTES) or b"a"
                                    for w in words))))


def _measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure(text) for text in batch], columns=list(MEASURES), dtype="int64")


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _judged(docs: DataFrame, text: str) -> DataFrame:
    """The packed rows of ``docs`` with their measurements and ``failed``."""
    measures = F.pandas_udf(_measures, ", ".join(f"{m} {kind}" for m, kind in MEASURES.items()))
    rows = packed(docs, _m=measures(F.coalesce(F.col(text), F.lit(""))))
    bits = [F.when(F.expr(fails), 1 << bit).otherwise(0) for bit, fails in enumerate(RULES.values())]
    failed = reduce(Column.bitwiseOR, bits).cast("long")
    return rows.select("*", "_m.*").withColumn("failed", failed)


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs``, the measurements, and ``failed`` with a bit per failed rule.

    A null text is an empty one: it has no words and fails ``few_words``. Repeated
    rows stay, and an empty table gives an empty ledger.
    """
    return unpacked(_judged(docs, text), docs.columns,
                    **{name: F.col(name) for name in [*MEASURES, "failed"]})


def passes(policy: str = "standard") -> Column:
    """Whether a row of the ledger fails none of the rules that the policy enforces."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def passing_documents(docs: DataFrame, policy: str = "standard", text: str = "text") -> DataFrame:
    """The documents that fail none of the policy's rules, as they came."""
    return restored(_judged(docs, text).filter(passes(policy)), docs.columns)


def ablations(ledger: DataFrame, policy: str = "standard") -> DataFrame:
    """What each rule of a policy does: ``rule``, ``failing`` and ``only_this`` documents.

    ``only_this`` counts the documents that the policy would keep without the rule.
    The ledger is reduced to one row per combination of bits first.
    """
    enforced = F.lit(mask(POLICIES[policy]))
    combinations = ledger.groupBy(F.col("failed").bitwiseAND(enforced).alias("failed")).count()
    return combinations.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"),
                 F.when(F.col("failed").bitwiseAND(mask([rule])) > 0, F.col("count")).otherwise(0)
                 .alias("failing"),
                 F.when(F.col("failed") == mask([rule]), F.col("count")).otherwise(0)
                 .alias("only_this"))
        for rule in POLICIES[policy]])).alias("r")).groupBy("r.rule").agg(
            F.sum("r.failing").alias("failing"), F.sum("r.only_this").alias("only_this"))
