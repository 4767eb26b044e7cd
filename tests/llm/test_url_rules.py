"""URL rules and the list of addresses against a plain loop, on addresses made up for this test."""

import random

from hitparade.llm.queries import URL_RULES
from hitparade.llm.url_filter import filter_urls


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host_end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    path = rest[host_end:]
    path = path[:min((path.find(c) for c in "?#" if c in path), default=len(path))]
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:host_end]), path


def canonical(url):
    host, path = split(url)
    return host.removeprefix("www.") + path.rstrip("/")


def test_filter_urls(spark):
    rng = random.Random(6)
    pick = lambda *options: rng.choice(options)
    urls = [pick("http://", "https://", "", "x://") + pick("www.", "", "a.", "EN.") + pick("example", "Other", "my-example")
            + pick(".net", ".com", ".org", ".network", "") + pick("", "/", "/en/", "/de/x", "/fr/", "/en", "/a//")
            + pick("", "?q=/en/", "#://x", "?") for _ in range(900)] + [None, "", "://", "a\n://b.net/\n"]
    listed = [u for u in urls[::9] if u] + [None, ""]
    pages = spark.createDataFrame([(i, u, "other", True) for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, possible boolean")
    held = {canonical(u) for u in listed} - {""}
    expected = set()
    for i, url in enumerate(urls):
        host, path = split(url)
        fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.text), default=None)
        verdict = best.verdict if best else "block" if canonical(url) in held else "allow"
        expected.add((i, host, path, best and best.text, verdict))
    found = filter_urls(pages, spark.createDataFrame([(u,) for u in listed], "url string"), URL_RULES)
    assert set(map(tuple, found.collect())) == expected
    empty = filter_urls(pages.limit(0), spark.createDataFrame([], "url string"), URL_RULES)
    assert empty.count() == 0
