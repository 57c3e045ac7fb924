from tripkit.llm.reputation import UrlRule, host_reputation, judge_pages

RULES = [UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/")]


def test_rules_hosts_and_paths(spark):
    urls = {
        1: "https://WWW.Example.com/en/a?x#y", 2: "http://a.example.com/en/", 3: "http://notexample.com/en/", 4: "http://example.com", 5: None,
        6: "no scheme", 7: "x://h?q=/p", 8: "http://é.ORG/É#a", 9: "a://b://c/d", 10: "http://com/",
    }
    pages = spark.createDataFrame([(n, url, "x", 0) for n, url in urls.items()], "page_id bigint, url string, host string, good int")
    outcomes = spark.createDataFrame([], "page_id bigint, good boolean")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, outcomes, RULES).collect()}
    assert found == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 2: ("a.example.com", "/en/", "example.com/en/", "block"),
        3: ("notexample.com", "/en/", "com/", "allow"), 4: ("example.com", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("h", "", None, "allow"), 8: ("é.org", "/É", None, "allow"), 9: ("b:", "//c/d", None, "allow"), 10: ("com", "/", "com/", "allow"),
    }
    assert judge_pages(pages.limit(0), outcomes).count() == 0


def test_bad_hosts_are_blocked_and_lend_their_name_to_neighbours(spark):
    hosts = [("good.a.org", 400, 390), ("bad.b.org", 400, 10), ("new.b.org", 0, 0), ("new.a.org", 0, 0), ("few.a.org", 2, 0), ("x.c.co.uk", 50, 45), ("y.d.co.uk", 0, 0), ("e.org", 100, 50)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(hosts, "host string, labelled bigint, good bigint")).collect()}
    assert found["bad.b.org"].reputation_bound < 0.1 < 0.9 < found["good.a.org"].reputation
    assert found["new.b.org"].reputation < found["few.a.org"].reputation < found["new.a.org"].reputation
    assert found["y.d.co.uk"].reputation > found["new.b.org"].reputation
    pages = spark.createDataFrame([(n, f"http://{'bad' if n % 2 else 'good'}.org/{n}") for n in range(80)], "page_id bigint, url string")
    outcomes = spark.createDataFrame([(n, n % 2 == 0) for n in range(60)] + [(1, None), (999, True)], "page_id bigint, good boolean")
    assert {r.page_id % 2: r.verdict for r in judge_pages(pages, outcomes).collect()} == {0: "allow", 1: "block"}
