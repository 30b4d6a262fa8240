"""Benchmark passages, repeated passages and repeated lines against plain searches."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from daybook.llm.decontamination import clean_documents, find_passages
from daybook.llm.line_dedup import repeated_lines
from daybook.llm.repeats import without_repeats
from daybook.llm.substring_dedup import chunks, repeated_passages
from odd_texts import no_frame, odd_documents, odd_frame, prose, words


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items):
    found, marked, named = plain_words(text), set(), set()
    for item, item_text in items:
        tokens = plain_words(item_text)
        size = min(10, len(tokens))
        for first in range(len(tokens) - size + 1 if tokens else 0):
            for at in range(len(found) - size + 1):
                if found[at:at + size] == tokens[first:first + size]:
                    marked |= set(range(at, at + size))
                    named.add(str(item))
    return len(found), len(marked), sorted(named)


@pytest.mark.parametrize("block_bytes", [16_000_000, 60])
def test_benchmark_passages(spark, monkeypatch, block_bytes):
    monkeypatch.setattr("daybook.llm.decontamination.BLOCK_BYTES", block_bytes)
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices("abcd", k=12))) for i in range(12)]
    items += [(20, "Short Item"), (21, ""), (22, None), (10, "b b b"), (23, " ".join(words(8, 30)).upper())]
    docs = [(i, " ".join(rng.choices(["a", "b", "c", "d", "x-", "short", "item."], k=rng.randint(0, 90))))
            for i in range(150)] + [(200, None), (201, "so: " + " ".join(words(8, 30)[5:25]) + "!")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in find_passages(frame, benchmark).collect()}
    for doc_id, text in docs:
        row = got[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == plain_hits(text, items)
        assert row.n_items == len(row.item_ids) and row.contaminated == (row.n_hit > 0)
    clean = {r.doc_id for r in clean_documents(frame, benchmark).collect()}
    assert clean == {i for i, row in got.items() if not row.contaminated}


def test_odd_documents_and_empty_benchmark(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    got = find_passages(odd_frame(spark), benchmark).collect()
    assert len(got) == len(odd_documents()) and not any(r.contaminated for r in got)
    assert clean_documents(odd_frame(spark), benchmark).columns == odd_frame(spark).columns
    assert find_passages(no_frame(spark), benchmark).collect() == []


def test_chunks_cover_the_text_and_resist_insertions():
    text = prose(7, 2000)
    ends, counted, digests, again = chunks(text, 20)
    assert np.all(np.diff(ends) > 0) and ends[-1] == len(text) and counted[-1] == 2000
    assert counted.tolist() == [len(text[:end].split()) for end in ends]
    assert len(digests) == len(again) and counted[len(digests) - 1] > 1900 and not again.any()
    shifted = set(chunks("Ünexpected words " + text[:5000] + " more " + text[5000:], 1)[2].tolist())
    assert sum(digest not in shifted for digest in chunks(text, 1)[2].tolist()) <= 6
    assert [len(part) for part in chunks("", 20)] == [0] * 4 and len(chunks("x" * 100_000, 20)[0]) == 1


def test_phrases_that_recur_by_chance_are_no_passage(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["sun", "rain", "wind", "snow"], k=300)) for _ in range(60)]
    copied = " ".join(texts[3].split()[40:140])
    docs = spark.createDataFrame([*enumerate(texts), (90, f"fog {copied} fog")], "doc_id long, text string")
    found = {r.doc_id: r.repeats for r in repeated_passages(docs).collect()}
    (run,) = found.pop(90)
    assert run["size"] >= 50 and not any(found.values())


@pytest.mark.parametrize("vocabulary", [["the"], ["a", "b"], ["so", "it", "goes"], words(5, 2000)])
def test_every_passage_of_fifty_words_shares_a_stretch(vocabulary):
    rng = random.Random(6)
    for turn in range(400):
        passage = " ".join(rng.choices(vocabulary, k=50))
        one, other = (set(chunks(f"{prose(turn * 2 + i, rng.randint(1, 40))} {passage} {prose(-turn - i, 9)}", 20)[2]
                          .tolist()) for i in range(2))
        assert one & other, passage


def passages_corpus():
    """Clean documents, and documents that share a passage of sixty words at different places."""
    shared = " ".join(words(99, 60))
    rows = [(i, prose(100 + i, 150)) for i in range(40)]
    rows += [(50 + i, f"{prose(200 + i, 30 + i)} {shared} {prose(300 + i, 20)}") for i in range(30)]
    return rows, shared


def test_repeated_passages_are_found_and_cut(spark):
    rows, shared = passages_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(docs)
    by_id = {r.doc_id: r for r in found.collect()}
    assert not any(by_id[i].repeats for i in [*range(40), 50])
    texts = dict(rows)
    for i in range(51, 80):
        (run,) = by_id[i].repeats
        assert run["size"] >= 30 and texts[i][run["start"]:run["end"]].strip() in shared
    short = {r.doc_id: r.text for r in without_repeats(docs, found).collect()}
    assert all(short[i] == texts[i] for i in [*range(40), 50])
    assert all(len(texts[i]) - len(short[i]) == by_id[i].repeats[0]["end"] - by_id[i].repeats[0]["start"]
               for i in range(51, 80))


def plain_repeated_lines(rows, window=3):
    """Numbers of the repeated lines of each document, by looking at all earlier runs."""
    seen, marked = {}, {}
    for doc_id, text in rows:
        lines = [line.strip() for line in (text or "").split("\n") if line.strip()]
        size, marked[doc_id], own = min(window, len(lines)), set(), {}
        for at in range(len(lines) - size + 1 if lines else 0):
            run = tuple(lines[at:at + size])
            if run in seen or at >= own.setdefault(run, at) + size:
                marked[doc_id] |= set(range(at, at + size))
        seen |= own
    return {doc_id: len(found) for doc_id, found in marked.items()}


def test_repeated_lines(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join(rng.choice(["", " "]) + rng.choice("abcdefgh") * 3 for _ in range(rng.randint(0, 14))))
            for i in range(300)] + [(400, None), (401, ""), (402, "long " * 50_000)]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_repeated for r in found.collect()} == plain_repeated_lines(rows)


def test_long_passages_on_one_or_two_lines_are_repeated(spark):
    line, pair = " ".join(words(70, 60)), " ".join(words(71, 25)) + "\n" + " ".join(words(72, 25))
    brief = " ".join(words(73, 12))
    texts = [f"{line}\nfirst\n{pair}\nsecond\n{brief}\nthird", f"one\n{line}\ntwo", f"one more\n{pair}\nlast",
             f"a\n{brief}\nb", f"c\n{pair.splitlines()[0]}\nd", line, f"{brief}\n{line} \ne\n{line}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][run["start"]:run["end"]].strip() for run in r.repeats]
             for r in repeated_lines(docs).collect()}
    assert found == {0: [], 1: [line], 2: [pair], 3: [], 4: [], 5: [line], 6: [line, line]}


@pytest.mark.parametrize("find", [repeated_passages, repeated_lines])
def test_repeats_in_odd_documents(spark, find):
    got = find(odd_frame(spark))
    rows = got.collect()
    assert len(rows) == len(odd_documents())
    repeated = {r.doc_id for r in rows if r.n_repeated}
    assert {7, 8} <= repeated and not repeated & {0, 1, 2, 3, 4, 5, 6, 9, 10, None}
    kept = without_repeats(odd_frame(spark), got)
    assert kept.count() == len(odd_documents()) and kept.columns == odd_frame(spark).columns
    assert {r.text for r in kept.collect() if r.doc_id == 6} == {prose(1, 400)}
    assert find(no_frame(spark)).collect() == []
