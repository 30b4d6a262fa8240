"""Quality measurements and policies, and archives written and read back."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daybook.llm.archives import (
    arc_records, read_arc, read_warc, stored_payloads, unzipped, warc_records, write_warc,
)
from daybook.llm.quality import POLICIES, ablations, passes, passing_documents, rule_ledger
from daybook.session import new_work_dir
from odd_texts import no_frame, odd_documents, odd_frame, prose


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_measurements_and_verdicts(spark):
    rows = [*odd_documents(), (50, "| cell | cell2 " * 60, None, None, None), (51, "no no no " * 3, "web", None, None)]
    got = rule_ledger(spark.createDataFrame(rows, odd_frame(spark).schema)).withColumn(
        "base", passes("basic")).withColumn("good", passes()).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) \
        == Counter((row[0], *plain_measures(row[1])) for row in rows)
    for r in got:
        assert r.base == (r.n_words >= 50 and 100 * r.n_repeat_words <= 50 * r.n_words)
        assert r.base or not r.good
    assert {r.doc_id for r in got if r.good} == {6, 7, 8, 9, 10, None}


def test_policies_keep_whole_rows(spark):
    kept = passing_documents(odd_frame(spark))
    assert kept.columns == odd_frame(spark).columns
    assert set(map(tuple, kept.collect())) <= set(odd_documents())
    assert passing_documents(no_frame(spark)).collect() == rule_ledger(no_frame(spark)).collect() == []


def test_ablations(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,), (8,)], "failed long")
    got = {r.rule: (r.failing, r.only_this) for r in ablations(ledger, "basic").collect()}
    assert got == {"few_words": (3, 2), "repeated_words": (2, 1)} and list(got) and len(POLICIES["basic"]) == 2


# Two archives made up for the tests, one of each version of the header line.
PAGE = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + "<p>Grüße</p>\r\n\r\nWARC/1.0\r\n".encode() * 9


def arc(version, fields, records):
    about = f"{version} 0 test\n{fields}\n".encode()
    data = b"filedesc://x 0.0.0.0 19990101000000 text/plain %d\n%s\n" % (len(about), about)
    return data + b"".join(line + b" %d\n%s\n" % (len(block), block) for line, block in records)


VERSION_1 = arc(1, "URL IP-address Archive-date Content-type Archive-length",
                [(b"http://a/1 10.0.0.1 19990203040506 text/html", PAGE),
                 (b"http://a/2 10.0.0.1 19990203040507 text/html", PAGE),
                 (b"http://a/3 10.0.0.1 19990203040508 text/html", b"HTTP/1.0 200 OK\r\n\r\nsmall"),
                 (b"dns:a 10.0.0.2 19990203040509 text/dns", b"")])
VERSION_2 = arc(2, "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
                   "Archive-length",
                [(b"http://b/0 10.0.0.1 19980203040506 text/html 200 - - 0 f", PAGE),
                 (b"http://b/3 10.0.0.1 19980203040508 text/html 200 - - 9 f", b"HTTP/1.0 200 OK\r\n\r\nsmall")])


def test_versions_of_the_header_line():
    one, two = (list(arc_records("x.arc", data)) for data in (VERSION_1, gzip.compress(VERSION_2)))
    assert [r["url"] for r in one] == ["http://a/1", "http://a/2", "http://a/3", "dns:a"]
    assert one[0]["payload"] == PAGE.partition(b"\r\n\r\n")[2] and one[3]["http"] is None
    assert two[0]["date"] == "1998-02-03T04:05:06Z" and two[1]["payload"] == b"small"
    assert len({r["record_id"] for r in one + two}) == 6


def test_archives_read_back(spark):
    files = spark.createDataFrame([("a.arc", VERSION_1), ("b.arc.gz", gzip.compress(VERSION_2))],
                                  "path string, content binary")
    path = new_work_dir(spark, "test")
    records = read_arc(files)
    write_warc(records, path, F.col("date"))
    back = {r.headers["WARC-Target-URI"]: r for r in read_warc(spark, path).collect()}
    assert {u: r.headers["WARC-Type"] for u, r in back.items()} == {
        "http://a/1": "revisit", "http://a/2": "revisit", "http://a/3": "response", "dns:a": "resource",
        "http://b/0": "response", "http://b/3": "response"}
    for record in records.collect():
        again = back[record.url]
        assert again.headers["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(record.payload).hexdigest()
        assert again.http == record.http
        if again.headers["WARC-Type"] == "revisit":
            assert again.payload == b"" and again.headers["WARC-Refers-To"] == back["http://b/0"].headers["WARC-Record-ID"]
        else:
            assert again.payload == record.payload


def test_no_records_make_an_empty_archive(spark):
    path = new_work_dir(spark, "test")
    write_warc(read_arc(spark.createDataFrame([], "path string, content binary")), path, F.col("date"))
    assert read_warc(spark, path).collect() == [] and list(warc_records(b"")) == []


def test_damaged_and_unusual_archives_lose_and_multiply_nothing(spark):
    # Made-up archives as old crawlers left them: line feeds, spaces in addresses, long and broken lines.
    long_url = b"http://c/" + b"x" * 100_000
    header = b" 10.0.0.1 19990203040506 text/html"
    rows = [(b"http://c/with two spaces" + header, b"HTTP/1.0 200 OK\nServer: \xe9\xff\n\n" + b"page " * 40),
            (long_url + header, b"HTTP/1.0 200 OK\r\n\r\nlong"),
            (b"http://c/3" + header, b"HTTP/1.0 304 Not Modified\r\n")]
    data = arc(1, "URL IP-address Archive-date Content-type Archive-length", rows)
    broken = data.replace(b"http://c/with two spaces" + header + b" ", b"http://c/broken text/html x")
    cut = data[:-20]
    files = spark.createDataFrame([("a/x.arc", data), ("b/x.arc", data), ("c/x.arc", broken), ("d/x.arc", cut)],
                                  "path string, content binary")
    path = new_work_dir(spark, "test")
    found = read_arc(files).collect()
    assert len(found) == len({r.record_id for r in found}) == 12
    assert sorted(r.problem for r in found if r.problem) == ["ends early", "no header line"]
    for record, (line, block) in zip(found[:3], rows):
        assert record.url.encode() == line.removesuffix(header)
        assert (record.http + record.payload) == block
    assert found[0].payload == b"page " * 40 and found[2].payload == b""
    write_warc(read_arc(files), path, F.col("date"))
    back = read_warc(spark, path).collect()
    assert len(back) == 10 and {r.http for r in back} == {r.http for r in found if not r.problem}
    report = stored_payloads(spark, path, F.col("headers")["WARC-Target-URI"]).collect()
    pages = [r for r in report if r.payload_bytes == 200]
    assert sorted(r.record_type for r in pages) == ["response", "revisit", "revisit"]
    assert {r.payload_digest for r in pages} == {hashlib.sha256(b"page " * 40).hexdigest()}


def test_one_gzip_member_for_each_record_is_read_in_linear_time():
    def seconds(members):
        page = random.Random(1).randbytes(2_000)
        content = gzip.compress(page, 1) * members
        began = time.process_time()
        assert len(unzipped(content)) == members * len(page)
        return time.process_time() - began
    seconds(100)
    assert seconds(12_000) < 8 * seconds(3_000) + 0.2
    whole = gzip.compress(b"first") + gzip.compress(b"second" * 50)[:20] + gzip.compress(b"third")
    assert unzipped(whole).startswith(b"first") and unzipped(whole).endswith(b"third")


@pytest.mark.parametrize("text", [prose(1, 60)])
def test_clean_text_passes(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert passing_documents(docs).count() == 1
