import base64
import hashlib

import pytest

from meteolake.llm import warc


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, scratch):
    pages = [(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\n" * 100_000),
             (6, "u", "WARC/1.1\r\n\r\n"), (6, "u", "WARC/1.1\r\n\r\n")] + [(i, "v", f"page {i} " * 30) for i in range(10, 400)]
    df = spark.createDataFrame([(*p, "y") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    warc.write_archives(df, f"{scratch}/archives")
    got = sorted(warc.read_archives(spark, f"{scratch}/archives").collect())
    assert len(got) == len(pages)
    largest = {}
    for i, _, html in pages:
        largest[html or ""] = max(i, largest.get(html or "", i))
    for r, (i, url, html) in zip(got, sorted(pages, key=lambda p: p[0]), strict=True):
        data = (html or "").encode()
        refers_to = None if largest[html or ""] == i else largest[html or ""]
        assert (r.page_id, r.payload_bytes, r.refers_to) == (i, len(data), refers_to)
        assert r.record_type == ("response" if refers_to is None else "revisit")
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert bytes(r.payload) == (data if refers_to is None else b"")
        assert r.url == url


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_damage_is_an_error():
    archive = b"".join(warc._frames(iter([(1, "u", b"text " * 99, "00" * 20, None)]), warc.DATE))
    assert len(list(warc._records(archive, "here"))) == 1
    with pytest.raises(Exception):
        list(warc._records(archive[:-9], "here"))
