"""License names against a plain search, and notices with changed words. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from daybook.llm import licenses
from daybook.llm.decontamination import words_of

SCHEMA = "doc_id long, text string, n_words string, licenses string"


def found_in(spark, texts):
    frame = spark.createDataFrame([(i, text, "old", "old") for i, text in enumerate(texts)], SCHEMA)
    return {row.doc_id: row for row in licenses.find_licenses(frame).collect()}


def plain_names(text):
    words = words_of(text)
    return sorted((start, start + len(name.split()), label) for name, label in licenses.NAMES
                  for start in range(len(words))
                  if words[start:start + len(name.split())] == words_of(name))


def test_names_equal_a_plain_search(spark):
    rng = random.Random(3)
    words = "gnu General public LICENSE apache license cc by mit licence é 7 sale".split()
    texts = [rng.choice([" ", "\n", "-", ". "]).join(rng.choices(words, k=rng.randrange(0, 60))) for _ in range(300)]
    texts += [None, "", "CC", "mit license", "MIT License" * 2, "cc by " * 20_000]
    got = found_in(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        names = [(p.start, p.end, p.label) for p in got[i].licenses if p.kind == "name"]
        assert names == plain_names(text)
        assert got[i].n_words == len(words_of(text))


def test_a_notice_with_words_put_in_left_out_and_changed(spark):
    notice, label = licenses.NOTICES[0]
    words = notice.split()
    changed = words[:6] + ["and", "forever"] + words[6:14] + words[15:20] + ["other"] + words[21:]
    texts = [notice, "Some words first. " + " ".join(changed) + " and more", " ".join(words[:8]),
             notice + " " + notice, "nothing of the kind"]
    got = {i: [p for p in row.licenses if p.kind == "notice"] for i, row in found_in(spark, texts).items()}
    assert [(p.label, p.start, p.end, p.share) for p in got[0]] == [(label, 0, len(words_of(notice)), 1.0)]
    assert [(p.label, p.start) for p in got[1]] == [(label, 3)] and 0.7 <= got[1][0].share < 1
    assert got[2] == [] and got[4] == []
    assert [p.start for p in got[3]] == [0, len(words_of(notice))]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "mit license", "", "")] * 3 + [(None, "cc by", "", ""), (1, "cc by", "", "")]
    got = licenses.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.text, len(r.licenses)) for r in got) == sorted(
        (str(i), text, 1) for i, text, *_ in rows)
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_hashes_do_not_depend_on_how_texts_are_cut(monkeypatch):
    data = np.frombuffer("One two, three four and FIVE six".encode(), np.uint8)
    offsets = np.array([0, 5, 5, 20, len(data)])
    whole = licenses.word_hashes(data, offsets)
    monkeypatch.setattr(licenses, "HASHED_TOGETHER", 2)
    for a, b in zip(whole, licenses.word_hashes(data, offsets)):
        assert a.tolist() == b.tolist()
    assert whole[1].tolist() == [0, 2, 2, 5, 8]
