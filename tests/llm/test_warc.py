import base64
import gzip
import hashlib
import os
import random

from riskframe.llm.warc import archive_round_trip, read_archives, resolve_revisits, write_archives

COLUMNS = "page_id long, url string, html string, digest string"


def expected(pages):
    """Type and original per page, found by comparing the contents themselves."""
    keeper = {}
    for i, _, html in pages:
        keeper[html or ""] = max(keeper.get(html or "", i), i)
    return {i: ("response", None) if keeper[html or ""] == i else ("revisit", keeper[html or ""]) for i, _, html in pages}


def test_archives_return_every_page(spark, scratch):
    rng = random.Random(4)
    # Made up for the test: contents full of the line breaks that also separate records.
    breaks = ["".join(rng.choice(["\r\n", "\r", "\n", "x", "é", "WARC/1.1\r\n"]) for _ in range(rng.randrange(30))) for _ in range(300)]
    contents = [None, "", "\r\n", "\r\n\r\n", "\r\n\r\n\r\n", "a\r\n\r", "<p>page</p>" * 100_000, *breaks, "copy", "copy", "copy"]
    pages = [(i, f"http://a.example/{i} b\r\n", html) for i, html in enumerate(contents)]
    df = spark.createDataFrame([(*p, "x") for p in pages], COLUMNS)
    write_archives(df.repartition(3), f"{scratch}/a")
    found = {r.page_id: r for r in resolve_revisits(read_archives(spark, f"{scratch}/a")).collect()}
    assert {i: (r.record_type, r.original_page_id) for i, r in found.items()} == expected(pages)
    for i, _, html in pages:
        payload = (html or "").encode()
        assert bytes(found[i].payload) == payload and found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i].url == f"http://a.example/{i}%20b%20%20"


def test_short_contents_can_stay_whole(spark, scratch):
    rows = [(1, None, "ab", ""), (2, None, "ab", ""), (3, "u", "long text", ""), (4, "u", "long text", "")]
    write_archives(spark.createDataFrame(rows, COLUMNS), f"{scratch}/a", min_bytes=5)
    records = read_archives(spark, f"{scratch}/a").collect()
    assert {r.page_id: r.record_type for r in records} == {1: "response", 2: "response", 3: "revisit", 4: "response"}
    assert {r.url for r in records} == {None, "u"}


def test_odd_rows_and_empty_tables(spark, scratch):
    rows = [(None, "u", "a", ""), (None, None, "a", ""), (5, "u", "a", ""), (5, "u", "a", ""), (4, "u", "a", ""), (4, "u", "a", "")]
    write_archives(spark.createDataFrame(rows, COLUMNS), f"{scratch}/a")
    found = resolve_revisits(read_archives(spark, f"{scratch}/a")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.original_page_id) for r in found) == [
        (0, "response", None), (0, "response", None), (4, "revisit", 5), (4, "revisit", 5), (5, "response", None), (5, "response", None)
    ]
    write_archives(spark.createDataFrame([], COLUMNS), f"{scratch}/empty")
    assert resolve_revisits(read_archives(spark, f"{scratch}/empty")).count() == 0


def test_files_are_plain_warc(spark, scratch):
    write_archives(spark.createDataFrame([(1, "http://a.example/", "<p>é</p>", "")], COLUMNS), f"{scratch}/a")
    names = [n for n in os.listdir(f"{scratch}/a") if n.endswith(".gz")]
    text = b"".join(gzip.open(f"{scratch}/a/{n}").read() for n in names).decode()
    head, http, html = text.split("\r\n\r\n")[:3]
    assert head.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and html == "<p>é</p>" and text.endswith("\r\n\r\n")
    assert f"Content-Length: {len((http + html).encode()) + 4}" in head


def test_job_covers_the_whole_table(spark, small_dir):
    pages = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()]
    found = {r.page_id: (r.record_type, r.refers_to) for r in archive_round_trip(spark, small_dir).collect()}
    assert found == expected(pages)
