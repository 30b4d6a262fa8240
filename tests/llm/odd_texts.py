"""Documents made up for the tests: odd rows, copies, shared passages and long texts."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, source string, size string, spans string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnoprstuvwé", k=rng.randint(2, 9))) for _ in range(n)]


def prose(seed: int, n: int) -> str:
    """``n`` made-up words in lines of twelve."""
    found = words(seed, n)
    return "\n".join(" ".join(found[i:i + 12]) for i in range(0, n, 12))


def odd_documents() -> list[tuple]:
    """Nulls, empty and blank texts, ties, repeated rows and ids, one long text, and clashing columns."""
    texts = [None, "", " \t\n ", "word", "two words", "Ünï cödé 😀 text", prose(1, 400), prose(1, 400),
             prose(1, 399) + " changed", prose(2, 60), prose(3, 30_000), "same " * 200, "a\n\nb\na\na"]
    sources = ["web", "web", None, "books", "web", "", "web", "code"]
    rows = [(i, text, sources[i % len(sources)], "kept" if i % 2 else None, "x")
            for i, text in enumerate(texts)]
    return [*rows, rows[6], rows[6], (None, prose(4, 50), None, None, None), (None, None, None, None, None),
            (3, "another text with the same id", "web", None, None)]


def odd_frame(spark):
    return spark.createDataFrame(odd_documents(), COLUMNS)


def no_frame(spark):
    return spark.createDataFrame([], COLUMNS)
