import base64
import hashlib
import random

import pytest

from marquee.llm import warc


def made_up_pages():
    """Pages that quote archive records, line breaks and other text that could mislead a reader."""
    rng = random.Random(9)
    fake = ("WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    parts = [fake, "WARC/1.0\r\n", "\r\n\r\n", "<p>é日本</p>", "x" * 300, "Content-Length: 9\r\n", "\n", "WARC/1."]
    bodies = [None, "", "", fake, fake * 40] + ["".join(rng.choice(parts) for _ in range(rng.randrange(9))) for _ in range(250)]
    return [(i * 7 % 1009, f"http://a.example/{i}\r\nX: 1" if i % 3 else None, b) for i, b in enumerate(bodies)]


@pytest.mark.parametrize("split", ["4096b", "128m"])
def test_round_trip(spark, make, tmp_path, split):
    pages = made_up_pages()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        warc.write_archives(make(pages, "page_id long, url string, html string").coalesce(3), str(tmp_path / "w"))
        got = {r["page_id"]: r for r in warc.page_records(warc.read_archives(spark, str(tmp_path / "w"))).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = {}
    for i, _, body in pages:
        first[body or ""] = min(first.get(body or "", i), i)
    assert len(got) == len(pages)
    for i, url, body in pages:
        data = (body or "").encode()
        r = got[i]
        assert r["payload_bytes"] == len(data)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if first[body or ""] == i:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, data)
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", first[body or ""], None)
        assert (r["url"] is None) == (url is None)


def test_small_payloads_are_not_revisited(spark, make, tmp_path):
    pages = [(1, "u", "same"), (2, "u", "same"), (3, "u", "longer same"), (4, "u", "longer same"), (None, "u", "longer same")]
    warc.write_archives(make(pages, "page_id long, url string, html string"), str(tmp_path / "w"), revisit_from_bytes=5)
    got = {r["page_id"]: r["refers_to"] for r in warc.page_records(warc.read_archives(spark, str(tmp_path / "w"))).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3, None: 3}


def test_empty_table(spark, make, tmp_path):
    warc.write_archives(make([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0
