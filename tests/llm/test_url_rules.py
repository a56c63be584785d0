import random
import re

from pyspark.sql import functions as F

from quayside.llm.url_rules import FIXED_RULES, judge_urls, match_rules


def _parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split("[?#]", rest[len(host):])[0]


def _fixed(host, path):
    fits = [(len(h + p), h + p, v) for v, h, p in FIXED_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


def test_fixed_rules_win_and_mined_rules_decide_the_rest(spark):
    rng = random.Random(10)
    odd = [None, "", "no scheme", "http://", "x://ORG", "x://a.ORG/", "http://example.org/es/1?u=://b.com/de/", "http://É.com\n/fr/2", "http://badexample.org/es/",
           "http://nope.net/?q=1&r=2#://", "http://example.org/en/12", "http://example.org/en/2"]
    urls = odd + [f"http://{rng.choice(['a', 'b', 'www'])}.example.{rng.choice(['org', 'com', 'net'])}/{rng.choice(['es', 'fr', 'de', 'en'])}/{rng.randrange(1000)}" for _ in range(600)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("tokens", F.lit(1))
    rows = judge_urls(pages).collect()
    assert len(rows) == len(urls)
    learnt = {"/de/": set(), "/fr/": set()}
    for r in rows:
        host, path = _parts(urls[r["page_id"]])
        rule, verdict = _fixed(host, path)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if rule else r["verdict"] in ("allow", "block")
        if host.endswith("example.net") and path[:4] in ("/de/", "/fr/"):  # learnt from the other domains
            learnt[path[:4]].add(r["verdict"])
    assert learnt["/fr/"] == {"allow"} and len(learnt["/de/"]) == 1
    verdicts = {r["verdict"] for r in rows if r["host"].endswith(".net") and r["path"].startswith("/es/")}
    assert verdicts == {"block"}
    assert judge_urls(pages.limit(0)).count() == 0


def test_matching_equals_checking_every_rule(spark):
    rng = random.Random(11)
    names = "abcdefgh"
    sets = sorted({tuple(sorted(rng.sample(names, rng.randint(1, 6)))) for _ in range(60)})
    rules = [(sorted(rng.sample(names, rng.randint(1, 3))), rng.choice(["allow", "block"]), rng.random(), rng.random()) for _ in range(15)]
    got = match_rules(
        spark.createDataFrame([(list(s),) for s in sets], "tokens array<string>"),
        spark.createDataFrame(rules, "tokens array<string>, verdict string, confidence double, support double"),
    )
    want = {s: max((c, p, v) for t, v, c, p in rules if set(t) <= set(s))[2] for s in sets if any(set(r[0]) <= set(s) for r in rules)}
    assert {tuple(r["tokens"]): r["mined"] for r in got.collect()} == want
