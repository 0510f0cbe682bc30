"""Parsing, rules and shrinkage on a few made-up pages."""

from __future__ import annotations

from encore.llm import url_reputation as ur

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]


def test_judge(spark):
    bad, good = [("http://spam.test.org/x", 0)] * 30, [(f"http://h{i % 9}.fine.org/y", 1) for i in range(60)]
    odd = [(None, None), ("no scheme", None), ("HTTP://WWW.Example.com/en/a?b#c", None), ("a://b.example.com/en/://", None),
           ("x://example.com", None), ("x://notexample.com/En/", None), ("x://new.test.org#top/", None), ("x://ÉCOLE.fr?q", None)]
    pages = spark.createDataFrame([(i, *r, "kept") for i, r in enumerate(odd + bad + good)], "page_id long, url string, good int, Host string")
    found = {r.page_id: r for r in ur.judge(pages, RULES).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(8)] == [
        ("", "", None), ("", "", None), ("www.example.com", "/en/a", "www.example.com/en/"), ("b.example.com", "/en/://", "example.com/en/"),
        ("example.com", "", None), ("notexample.com", "/En/", "com/"), ("new.test.org", "", None), ("École.fr", "", None)]
    assert [found[i].verdict for i in (2, 3, 5, 8, 40)] == ["allow", "block", "allow", "block", "allow"]
    shares = {r.host: r for r in ur.host_reputation(pages.withColumn("host", ur.host_and_path("url")[0])).collect()}
    assert shares["spam.test.org"].share < shares["new.test.org"].share < shares["h1.fine.org"].share


def test_without_labels_or_rows(spark):
    pages = spark.createDataFrame([(1, "x://a.b/c", None)], "page_id long, url string, good int")
    assert ur.judge(pages, RULES).first().verdict == "allow"
    assert ur.judge(pages.limit(0), RULES).count() == 0
