"""URL parts and rules on made-up addresses, and the classifier on URLs it has not seen."""

from gale.llm import url_filter


def test_urls(spark):
    cases = {  # made-up addresses: host, path, rule, verdict (None: up to the classifier)
        "https://WWW.Example.ORG/es/5?x=/en/1": ("www.example.org", "/es/5", "example.org/es/", "block"),
        "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/5": ("notexample.org", "/es/5", "org/", "allow"),
        "http://a.com/fr/1": ("a.com", "/fr/1", "com/fr/", "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://a.org": ("a.org", "", None, None), "x://y?://z/": ("y", "", None, None),
        "no scheme /en/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "http://casino-bonus.example/slots": ("casino-bonus.example", "/slots", None, "block"),
        "http://cheap-pills-shop.example/order": ("cheap-pills-shop.example", "/order", None, "block"),
        "https://blog.mountain.example/en/12": ("blog.mountain.example", "/en/12", None, "allow"),
        "https://www.city-library.example/de/": ("www.city-library.example", "/de/", None, "allow"),
        "http://long.example/" + "a" * 100_000: ("long.example", "/" + "a" * 100_000, None, None)}
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, verdict string")
    classifier = url_filter.train_url_classifier(url_filter.labelled_urls(spark))
    rows = url_filter.filter_urls(pages, classifier).collect()
    assert len(rows) == len(cases)
    for r in rows:
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0), classifier).count() == 0
