from datetime import datetime

from eventfold.llm import url_lists

JAN, FEB, MAR, APR = (datetime(2024, m, 1) for m in (1, 2, 3, 4))
ENTRIES = "list string, host string, action string, changed_at timestamp, lists string"


def test_captures_are_judged_as_of_their_time(spark):
    entries = spark.createDataFrame([
        ("spam", "Bad.example", "add", JAN, "x"), ("spam", "bad.example", "add", FEB, "x"),
        ("spam", "bad.example", "remove", MAR, "x"), ("spam", "bad.example", "add", APR, "x"),
        ("adult", "www.bad.example", "add", FEB, "x"), ("spam", "both.example", "add", JAN, "x"),
        ("spam", "both.example", "remove", JAN, "x"), ("spam", None, "add", JAN, "x"),
        ("spam", "gone.example", "remove", JAN, "x")], ENTRIES)
    captures = [(1, "http://a.bad.example/x", datetime(2023, 12, 31)), (2, "http://a.bad.example/x", JAN),
                (3, "HTTPS://WWW.bad.example:8/", FEB), (4, "http://bad.example", MAR), (5, "http://bad.example", APR),
                (6, "http://notbad.example", FEB), (7, None, FEB), (8, "http://bad.example", None), (9, "junk", FEB),
                (10, "http://both.example", FEB), (11, "http://gone.example", FEB), (11, "http://gone.example", FEB)]
    table = spark.createDataFrame([(*c, "x", "x") for c in captures],
                                  "page_id long, url string, fetched_at timestamp, host string, _host string")
    found = url_lists.judge_captures(table, entries).collect()
    assert len(found) == len(captures)
    lists = {r["page_id"]: r["lists"] for r in found}
    assert {i: x for i, x in lists.items() if x} == {
        2: ["spam"], 3: ["adult", "spam"], 4: ["adult"], 5: ["adult", "spam"]}
    assert all(r["blocked"] == bool(r["lists"]) for r in found)
    assert not any(r["blocked"] for r in url_lists.judge_captures(table, entries.limit(0)).collect())
    assert url_lists.judge_captures(table.limit(0), entries).collect() == []
