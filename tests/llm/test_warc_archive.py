import hashlib

from eventfold.llm import warc_archive as warc
from eventfold.llm.tables import store


def test_archive_gives_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_RECORDS", 3)
    big, tricky = "é" * 700, "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc" + "y" * 1000
    pages = [(1, "http://www.example.org/b?q=1#top", big), (2, "https://a.example.org/", big), (3, None, None),
             (4, "http://x.example/a b\r\nX: y", ""), (5, "http://www.example.org/b?q=1", tricky), (6, "", "small"),
             (7, "mailto:x", "small"), (8, "http://[bad", big), (9, "http://h.example/", "z" * 300_000)]
    table = spark.createDataFrame([(*p, "x", "x") for p in pages],
                                  "page_id long, url string, html string, _digest string, value string")
    path = f"{tmp_path}/archive"
    warc.write_archive(table, path)
    records = store(warc.read_archive(spark, path), "records")
    index = warc.build_index(records, lines=2)
    found = {r["page_id"]: r for r in warc.archived_pages(records, index).collect()}
    assert sorted(found) == [p[0] for p in pages]
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 8) if page_id in (1, 2) else ("response", None))

    lookup = warc.CaptureLookup(index)
    captures = dict(lookup.captures("http://www.example.org/b?q=1"))
    assert set(captures) == {1, 5}
    assert captures[5].startswith(b"WARC/1.1\r\nWARC-Type: response") and captures[5].endswith(tricky.encode())
    for page_id, url, _ in pages:
        if url and "\r" not in url:
            assert page_id in dict(lookup.captures(url))
    assert lookup.captures("http://unknown.example/") == []


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/archive")
    records = store(warc.read_archive(spark, f"{tmp_path}/archive"), "records")
    assert warc.archived_pages(records, warc.build_index(records)).collect() == []


def test_url_keys_bring_a_domain_together():
    assert warc.url_key("https://User@WWW.Example.org:80/A?b#c") == "org,example,www)/A?b"
    assert warc.url_key("http://example.org") == "org,example)/"
    assert warc.url_key(None) == ""
