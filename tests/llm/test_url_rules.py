"""Host, path and rules against plain string tests; globs against regular expressions."""

import random
import re

from corpus_rows import rows_of

from ledgerlens.llm.url_rules import GlobSet, UrlRule, judge_urls

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]
URLS = [
    None, "", "no scheme", "://", "http://", "http://Example.ORG/es/1", "https://a.example.org/en/12?x=/es/",
    "https://example.org/en/2", "https://notexample.org/es/", "http://x.com/fr/", "http://x.com/fr", "http://com/de/#a",
    "http://xcom/de/", "ftp://ÄB.org?q", "http://a.org#/", "http://org/a\nb", "http://a.net/login?next=http://b.org/",
    "http://a.net/" + "x" * 5_000, "http://a.net/é/login", "https://user@b.com:80/de/x://y", "http://b.net://c.org/",
]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.text), default=None)
    verdict = best.verdict if best else "block" if "/login" in path else "allow"
    return host, path, best and best.text, verdict


def test_addresses(spark):
    pages = spark.createDataFrame([(i, u, "kept", "kept") for i, u in enumerate([*URLS, URLS[5]])], "page_id bigint, url string, host string, rest string")
    expected = [(i, *plain(u)) for i, u in enumerate([*URLS, URLS[5]])]
    assert rows_of(judge_urls(pages, RULES, ["**/login**"])) == sorted(expected, key=repr)
    assert judge_urls(pages.limit(0), RULES, []).count() == 0
    assert {r.verdict for r in judge_urls(pages, [], []).collect()} == {"allow"}


def test_blocked_hosts_need_no_path(spark):
    urls = ["https://bigcasino.net", "https://bigcasino.net/", "https://site.xxx?x=1", "https://site.xxx#a", "https://a.net", "none", "https://a.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = judge_urls(pages, RULES, ["*casino*/**", "*.xxx/**", "*.org/**"]).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block"] * 4 + ["allow"] * 2 + ["block"]
    assert [r.path for r in found] == ["", "/", *[""] * 5] and {r.rule for r in found} == {None}


def test_globs_match_like_regular_expressions():
    draw = random.Random(4)
    globs = ["".join(draw.choice(["a", "b", "/", "*", "**", "é"]) for _ in range(draw.randrange(1, 9))) for _ in range(150)]
    texts = ["".join(draw.choice("ab/é") for _ in range(draw.randrange(0, 9))) for _ in range(300)]
    found = GlobSet(globs).match([t.encode() for t in texts])
    for column, glob in enumerate(globs):
        # Several wildcards in a row are as free as the freest of them.
        parts = re.sub(r"\*+", lambda m: "\0" if len(m[0]) > 1 else "*", glob)
        pattern = re.compile("".join({"\0": ".*", "*": "[^/]*"}.get(c, re.escape(c)) for c in parts))
        assert [bool(pattern.fullmatch(t)) for t in texts] == found[:, column].tolist(), glob
