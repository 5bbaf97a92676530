"""Cascades against plain sets, verdicts against a rule-by-rule comparison."""

import random

from clickpath.llm.url_filter import RULES, build_cascade, host_and_path, url_report


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, "allow" if best is None or best.allow else "block"


def test_cascade_is_exact_over_its_corpus(spark):
    rng = random.Random(2)
    keys = [f"key{i}" for i in range(30_000)]
    for listed in (set(rng.sample(keys, 2000)), set(keys[:3]), set(keys[:29_000]), set()):
        frame = spark.createDataFrame([(k,) for k in listed] * 2 + [(None,)], "key string")
        cascade = build_cascade(frame, spark.createDataFrame([(k,) for k in keys] + [(None,)], "key string"))
        assert {k for k, yes in zip(keys, cascade.listed(keys)) if yes} == listed


def test_verdicts(spark, tmp_path):
    urls = [
        None, "", "no scheme", "http://", "http://com", "http://com/", "https://WWW.Example.COM/en/1?x=/de/", "http://example.com/en/2#a",
        "http://badexample.com/en/", "http://m.example.com/en", "http://a.net/es/1", "http://net/fr/", "http://a.net?/es/", "http://É.org/x",
        "http://a.org/http://b.com/", "x://a.com:80/", "http://.net/es/\n", "http://" + "a." * 300 + "net/fr/" + "x" * 9000,
    ]
    rows = [(i, u, 1) for i, u in enumerate(urls)] + [(None, urls[6], 1), (3, urls[3], 1)]
    spark.createDataFrame(rows, "page_id long, url string, rule int").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(map(tuple, url_report(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted(((i, *plain(u)) for i, u, _ in rows), key=str)
    assert host_and_path("a://B/c?d") == ("b", "/c")


def test_report_on_pages(spark, small):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url").collect()}
    got = {r[0]: tuple(r[1:]) for r in url_report(spark, small).collect()}
    assert got == {i: plain(u) for i, u in urls.items()}
