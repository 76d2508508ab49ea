from pulsegrid.llm.url_templates import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow"}


def judged(spark, pages, labels, rules=RULES):
    pages = spark.createDataFrame(pages, "page_id long, url string, host string, verdict int")
    return {r.page_id: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(labels, "page_id long, bad boolean"), rules).collect()}


def test_host_path_and_longest_rule(spark):
    urls = ["HTTP://WWW.Example.NET/en/1?q#f", "http://example.net/de", "http://notnet/en", "http://a.net", None, "", "no scheme", "x://h?p/q", "http://a.net/é\n/b#c"]
    found = judged(spark, [(k, u, "clash", 1) for k, u in enumerate(urls)], [])
    assert found == {
        0: ("www.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/de", "net/", "block"), 2: ("notnet", "/en", None, "allow"),
        3: ("a.net", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("h", "", None, "allow"),
        8: ("a.net", "/é\n/b", "net/", "block"),
    }


def test_branch_of_bad_pages_is_blocked_and_others_stay(spark):
    kinds = ["news", "spam", "blog"]
    pages = [(k, f"https://site.org/{kinds[k % 3]}/{k}.html", None, None) for k in range(600)]
    labels = [(k, k % 3 == 1) for k in range(0, 600, 2)] + [(1, None), (2, False), (2, False)]
    found = judged(spark, pages, labels, {})
    assert {(kinds[k % 3], v[3]) for k, v in found.items()} == {("news", "allow"), ("spam", "block"), ("blog", "allow")}


def test_empty_table(spark):
    assert judged(spark, [], []) == {}
