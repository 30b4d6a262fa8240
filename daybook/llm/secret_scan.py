"""Find credentials in texts with one automaton for all rules.

The rules, reversed, are compiled into a single deterministic automaton that
reads each text once from its end: after every byte it knows which rules have a
match that starts there. From the first such place each rule's match is read off
with its own expression, and the search goes on behind it, as a search for that
rule alone would.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.automaton import backwards, compile_search, fold_case, parse
from daybook.llm.staging import packed, unpacked

SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Kind, expression, whether letters match in either case, and the shortest length that counts,
#: of the last group if there is one.
RULES = [
    ("assign", r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
     True, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", False, 16),
    ("hex", r"[0-9a-f]{32,}", False, 32),
    ("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", False, 0),
    ("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", False, 40),
    ("code_host", r"gh[pousr]_[A-Za-z0-9]+", False, 40),
    ("chat", r"xox[abprs]-[A-Za-z0-9-]+", False, 20),
    ("url_login", r"://[A-Za-z0-9._%+-]+:[A-Za-z0-9._%+-]+@", False, 0),
]


class SecretScanner:
    """The compiled rules: transitions as one list, and the rules that each state reports."""

    def __init__(self):
        trees = [parse(expression) for _, expression, _, _ in RULES]
        trees = [fold_case(tree) if rule[2] else tree for tree, rule in zip(trees, RULES)]
        transitions, found = compile_search([backwards(tree) for tree in trees])
        self.steps = (transitions * 256).astype(np.int32)
        self.found = found.tolist()
        self.expressions = [re.compile(expression, re.ASCII | re.IGNORECASE * either)
                            for _, expression, either, _ in RULES]

    def starts(self, text: str) -> list[tuple[int, int]]:
        """Places where matches start, last first, each with the mask of its rules."""
        # One byte for each character; what is outside ASCII matches no rule.
        data = text.encode("latin-1", "replace")[::-1]
        steps, reporting = self._steps, 256 * self.found.index(next(filter(None, self.found)))
        state, places = 0, []
        for place, byte in enumerate(data, 1):
            state = steps[state + byte]
            if state >= reporting:
                places.append((len(data) - place, self.found[state >> 8]))
        return places

    @cached_property
    def _steps(self) -> list[int]:
        return self.steps.ravel().tolist()

    def spans(self, text: str) -> list[dict]:
        """All secrets by start, then by the order of the rules; places count characters."""
        spans, free = [], [0] * len(RULES)
        for start, rules in reversed(self.starts(text)):
            for i, (kind, _, _, least) in enumerate(RULES):
                if rules >> i & 1 and start >= free[i]:
                    match = self.expressions[i].match(text, start)
                    free[i] = match.end()
                    if len(match[match.lastindex or 0]) >= least:
                        spans.append({"kind": kind, "start": start, "end": match.end()})
        return spans


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: kind, start and end (in characters, end exclusive) of each secret.

    The matches of a rule do not overlap; those of different rules may. Null and
    empty texts have none. Rows are kept as they are, repeats included.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner())

    @F.pandas_udf(SPANS)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(scanner.value.spans)

    rows = packed(docs, _secrets=scan(F.coalesce(F.col(text), F.lit(""))))
    return unpacked(rows, docs.columns, secrets=F.col("_secrets"))
