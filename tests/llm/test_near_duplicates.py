"""SimHash fingerprints and groups against all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from daybook.llm.components import components
from daybook.llm.simhash import block_masks, close_links, fingerprint, near_duplicates, one_of_each_group
from daybook.llm.staging import staged
from odd_texts import no_frame, odd_documents, odd_frame, prose


def plain_fingerprint(text, size=4):
    found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        found = found.replace(space, " ")
    words = [w for w in found.split(" ") if w]
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values, distance=4):
    """The smallest member of each value's group, by comparing all pairs."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {v: find(v) for v in values}


@pytest.mark.parametrize("text", ["", "one", "One TWO three", "É é A a", prose(5, 300), "x " * 5000])
def test_fingerprint(text):
    assert fingerprint(text, 4) & (1 << 64) - 1 == plain_fingerprint(text)


def test_groups_of_odd_documents(spark):
    got = near_duplicates(odd_frame(spark)).collect()
    prints = [(row[0], plain_fingerprint(row[1])) for row in odd_documents()]
    root = groups({p for _, p in prints})
    first = {}
    for doc_id, value in prints:
        if doc_id is not None:
            first[root[value]] = min(doc_id, first.get(root[value], doc_id))
    want = sorted((str(i), f"{v:016x}", first.get(root[v])) for i, v in prints)
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == want
    assert near_duplicates(no_frame(spark)).collect() == []


def test_one_document_of_each_group_stays(spark):
    kept = one_of_each_group(odd_frame(spark))
    assert kept.columns == odd_frame(spark).columns
    groups_ = {r.group_key for r in near_duplicates(odd_frame(spark)).collect()}
    rows = kept.collect()
    assert len(rows) == len(groups_) and 6 in {r.doc_id for r in rows} and 7 not in {r.doc_id for r in rows}
    assert set(map(tuple, rows)) <= set(odd_documents())


@pytest.mark.parametrize("n", [10, 10**6, 10**9, 10**12])
def test_close_fingerprints_share_blocks(n):
    rng, masks = random.Random(n), block_masks(n, 4)
    for _ in range(200):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped == 0 for mask in masks)


def test_crowds_and_chains_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("daybook.llm.simhash.CELL", 16)
    rng = random.Random(1)
    crowd = {sum(1 << bit for bit in rng.sample(range(12), rng.randint(0, 12))) for _ in range(400)}
    chain = {sum(7 << 3 * j for j in range(i)) | 1 << 63 for i in range(20)}
    loners = {rng.getrandbits(64) for _ in range(200)}
    values = crowd | chain | loners
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = close_links(staged(spark.createDataFrame(signed, "fingerprint long"), "test"), 4)
    assert links.count() < 64 * len(values)
    got = {r.node: r.root for r in components(links).collect()}
    found = {}
    for (v,) in signed:
        found.setdefault(got.get(v, v), set()).add(v & (1 << 64) - 1)
    want = {}
    for v, root in groups(values).items():
        want.setdefault(root, set()).add(v)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, want.values()))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(1000, 999), (5, 5)], "high long, low long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {999: 999, 1000: 999}
