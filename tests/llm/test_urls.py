"""URL verdicts against a plain loop, on made-up addresses and lists."""

import random

from ticklake.llm.urls import PAGE_RULES, UrlFilter, judge_urls, page_verdicts, rule_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def literal_verdict(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].translate(LOWER), rest[cut:].split("?")[0].split("#")[0]
    fitting = [(len(h + p), len(h), h + p, v) for h, p, v in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


def test_verdicts_match_a_plain_loop(spark):
    rng = random.Random(2)
    labels = ["a", "b", "example", "org", "com", "x" * 30]
    name = lambda n: ".".join(rng.choice(labels) for _ in range(rng.randint(1, n)))
    route = lambda n: "".join(rng.choice(["/", "e", "/en", "/é", "1"]) for _ in range(rng.randint(0, n)))
    rules = {(name(3), "/" + route(3)): rng.choice(["allow", "block"]) for _ in range(120)} | {("b.com", ""): "block"}
    rules = [(*k, v) for k, v in rules.items()]
    urls = [rng.choice(["http://", "HTTPS://", "", "x:/"]) + name(5) + "/" * rng.randint(0, 1) + route(6) + rng.choice(["", "?q=/en", "#/a?b"])
            for _ in range(1500)]
    urls += [None, "", "://", "a://", "http://A.B.COM", "http://b.com?x://a.org/", "http://b.com:80/en", "http://.org/", "http://x\n.b.com/\n",
             "http://a.com/" + "/en" * 30_000] + ["http://b.com/hot"] * 300
    frame = spark.createDataFrame([(i, u, "x", 0) for i, u in enumerate(urls)], "page_id long, url string, host string, form int")
    extra = [(None, "/", "block"), ("", "/", "block"), ("b.com", "en", "block"), ("a", "/", "unknown"), (*rules[0][:2], "allow")]
    got = judge_urls(frame, spark.createDataFrame(rules + extra, "host string, path string, verdict string"))
    rows = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert rows == {i: literal_verdict(u, rules) for i, u in enumerate(urls)}
    assert {"allow", "block"} == {r[3] for r in rows.values() if r[2]}


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (1, "http://a.org/"), (None, None)], "page_id long, url string")
    none = rule_table(spark, PAGE_RULES).limit(0)
    assert sorted(r.verdict for r in judge_urls(pages, none, "block").collect()) == ["block"] * 3
    assert [r.rule for r in judge_urls(pages, rule_table(spark, PAGE_RULES)).collect()].count("org/") == 2
    assert judge_urls(pages.limit(0), rule_table(spark, PAGE_RULES)).count() == 0


def test_filter_holds_every_entry_and_little_else(spark):
    forms = spark.range(3000).selectExpr("concat('h', id, '.org/') form")
    listed = UrlFilter(forms, 3000)
    assert forms.where(~listed.may_hold(forms.form)).count() == 0
    others = spark.range(20_000).selectExpr("concat('other', id, '.org/') form")
    assert others.where(listed.may_hold(others.form)).count() < 600


def test_pages_of_the_table(spark, sf_small):
    rows = page_verdicts(spark, sf_small).collect()
    pages = spark.read.parquet(f"{sf_small}/pages.parquet").select("page_id", "url").collect()
    assert sorted(tuple(r) for r in rows) == sorted((p.page_id, *literal_verdict(p.url, PAGE_RULES)) for p in pages)
