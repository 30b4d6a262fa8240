"""Source mixtures and shards against their definitions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from daybook.llm.mixing import mix_sources, mixed_documents
from daybook.llm.sharding import interleaved_shards
from odd_texts import no_frame, odd_documents, odd_frame, prose


def n_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share by weight, and share what is above a limit again, until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    found, open_, rest = {}, set(order), share * sum(sizes.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not over:
            return found | {s: weight[s] * level for s in open_}
        for s in over:
            found[s] = most * sizes[s]
            rest -= found[s]
        open_ -= over
    return found


def test_words_taken_meet_the_targets(spark):
    got = mix_sources(odd_frame(spark)).collect()
    sizes = Counter()
    for _, text, source, _, _ in odd_documents():
        sizes[source] += n_words(text)
    want, taken = targets(sizes), Counter()
    assert len(got) == len(odd_documents())
    for row in got:
        assert row.size == n_words(row.text) and row.source_size == sizes[row.source]
        assert row.target == pytest.approx(want[row.source])
        assert 0 <= row.taken <= 2 * row.size
        taken[row.source] += row.taken
    assert all(abs(taken[s] - want[s]) <= 0.501 for s in sizes)
    assert got[0].spans is None or got[0].spans == "x"
    again = mix_sources(odd_frame(spark).repartition(5)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_many_sources_fill_up_one_after_the_other(spark):
    rows = [(i, prose(i, 1 + i * i % 97), f"s{i % 11}") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += n_words(text)
    got = {r.source: r.target for r in mix_sources(docs).select("source", "target").distinct().collect()}
    assert got == pytest.approx(targets(sizes))


def test_mixed_documents_are_whole_texts_near_the_target(spark):
    rows = [(i, prose(i, 20), "ab"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixed_documents(docs).collect()
    want = targets({"a": 2000, "b": 2000})
    count = Counter(r.source for r in got)
    assert {tuple(r) for r in got} <= set(rows)
    assert all(abs(count[s] * 20 - want[s]) <= 20 for s in want)
    assert mixed_documents(no_frame(spark)).collect() == mix_sources(no_frame(spark)).collect() == []


def test_every_shard_has_the_mixture(spark):
    rows = [(i, f"text {i}", "hot" if i % 3 else f"s{i % 4}") for i in range(3000)]
    got = interleaved_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), 7).collect()
    shards = defaultdict(list)
    for row in got:
        shards[row.shard].append(row)
    assert sorted(r.doc_id for r in got) == list(range(3000)) and sorted(shards) == list(range(7))
    every = Counter(r.source for r in got)
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert len(members) in (3000 // 7, 3000 // 7 + 1)
        count = Counter(r.source for r in members)
        assert all(abs(count[s] - n / 7) <= len(every) for s, n in every.items())


def test_copies_of_a_row_go_to_different_shards(spark):
    rows = [(i // 3, f"text {i // 3}", "ab"[i // 3 % 2]) for i in range(3000)] + [(-1, "hot", "a")] * 1500
    got = interleaved_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), 10).collect()
    shards = defaultdict(list)
    for row in got:
        shards[row.doc_id].append(row.shard)
    hot = Counter(shards.pop(-1))
    assert len(hot) == 10 and max(hot.values()) - min(hot.values()) <= 4
    assert sum(len(set(found)) == 3 for found in shards.values()) >= 0.98 * len(shards)


def test_odd_rows_are_dealt_out_too(spark):
    got = interleaved_shards(odd_frame(spark), 24).collect()
    assert len(got) == len(odd_documents())
    assert max(Counter(r.shard for r in got).values()) == 1 and {r.slot for r in got} == {0}
    assert interleaved_shards(no_frame(spark), 24).collect() == []
